SELECT id_model, created_at, model_name, library_version, trained_on_import_date,
       CAST(n_rows_train AS BIGINT) AS n_rows_train, metrics, is_active
FROM model_artifact
