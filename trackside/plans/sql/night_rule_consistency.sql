WITH flagged AS (
    SELECT is_nuit AS night_by_type,
           CASE WHEN regexp_full_match(heure_depart[:8], '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                THEN split_part(heure_depart, ':', 1)::INT END AS departure_hour,
           coalesce(departure_hour NOT BETWEEN 6 AND 21, true)::INT AS night_by_hour, id_trajet
    FROM ${prepared_rows})
SELECT night_by_type, night_by_hour, count(id_trajet) AS n_rows,
       n_rows - count(departure_hour) AS n_no_time,
       100 * n_rows / nullif(sum(n_rows) OVER (), 0) AS pct
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(night_by_type, night_by_hour)
LEFT JOIN flagged USING (night_by_type, night_by_hour)
GROUP BY night_by_type, night_by_hour
