SELECT id_model, decode(artifact)::JSON AS model
FROM (FROM model_artifact WHERE is_active ORDER BY id_model DESC LIMIT 1)
