WITH features AS (
    SELECT id_trajet AS id, * FROM ${database_services} WHERE is_valid AND distance_km IS NULL)
SELECT id AS id_trajet, * EXCLUDE (id, p)
FROM ${linear_predictions}
