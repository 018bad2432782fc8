SELECT count(*) AS n_rows,
       n_rows - count(DISTINCT id_trajet) AS n_repeated_ids,
       (SELECT count(*) FROM ${od_rollup}) AS n_links,
       count(*) FILTER (emission_co2_kg < 0) AS n_negative_co2,
       count(*) FILTER (duree_minutes <= 0) AS n_nonpositive_duration,
       count(*) FILTER (distance_km = 0) AS n_zero_distance,
       median(distance_km) AS median_distance_km,
       100 * count(*) FILTER (distance_km IS NULL) / nullif(n_rows, 0) AS pct_no_distance,
       100 * count(*) FILTER (paire_pays = 'FR-FR') / nullif(n_rows, 0) AS pct_fr_fr,
       100 * count(*) FILTER (code_pays_dep <> code_pays_arr) / nullif(n_rows, 0)
           AS pct_international
FROM ${working_rows}
