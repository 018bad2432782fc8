SELECT id_ligne, nom_ligne, count(*) AS n_services, count(distance_km) AS n_labelled,
       count(*) FILTER (distance_km >= 500) AS n_possible,
       100 * n_possible / n_labelled AS pct_possible,
       median(duree_minutes) FILTER (distance_km >= 500) AS duree_med
FROM ${database_services} JOIN ligne USING (id_ligne)
WHERE is_valid
GROUP BY id_ligne, nom_ligne
HAVING n_possible > 0
