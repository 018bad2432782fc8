WITH accepted AS ${accepted_imports},
trained AS (SELECT max(trained_on_import_date) FROM model_artifact)
SELECT max(date_import) AS import_watermark, (FROM trained) AS last_trained,
       count(date_import) FILTER (coalesce(date_import > (FROM trained), true)) AS n_pending,
       count(date_import) FILTER (coalesce(date_import > (FROM trained), true)) > 0 AS retrain
FROM accepted
