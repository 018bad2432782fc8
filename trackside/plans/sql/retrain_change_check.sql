SELECT *,
       import_watermark IS NOT NULL AND coalesce(import_watermark > last_trained, true) AS retrain
FROM (SELECT (SELECT max(date_import) FROM ${accepted_imports}) AS import_watermark,
             (SELECT max(trained_on_import_date) FROM model_artifact) AS last_trained)
