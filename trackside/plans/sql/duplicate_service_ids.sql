SELECT id_trajet, count(*) AS n_rows, n_rows - 1 AS n_extra,
       count(DISTINCT working) AS n_versions, n_versions > 1 AS is_conflict
FROM ${working_rows} AS working
GROUP BY id_trajet
HAVING n_rows > 1
