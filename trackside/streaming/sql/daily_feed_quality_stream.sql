WITH services AS (SELECT DISTINCT ON (id_message) * FROM trajet_feed WHERE date_maj IS NOT NULL)
SELECT date_maj::DATE AS day, count(*) AS n_messages, count(*) FILTER (is_valid) AS n_valid,
       count(distance_km) FILTER (is_valid) AS n_located,
       count(*) FILTER (date_import > date_maj + INTERVAL 24 HOURS) AS n_late
FROM ${described_services} LEFT JOIN historique_import USING (id_import)
GROUP BY day
