WITH features AS (SELECT row_id AS id, * FROM training_set)
SELECT id AS row_id, * EXCLUDE (id, p)
FROM ${linear_predictions}
