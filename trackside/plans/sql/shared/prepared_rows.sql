-- The valid rows of the working file with their derived and standardised features.
WITH derived AS (
    SELECT *,
           distance_km / duree_minutes * 60 AS vitesse_kmh,
           CASE WHEN regexp_full_match(heure_depart, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                THEN split_part(heure_depart, ':', 1)::INT
                     + split_part(heure_depart, ':', 2)::INT / 60 END AS heure_decimale,
           coalesce(type_train = 'nuit', false)::INT AS is_nuit,
           (code_pays_dep <> code_pays_arr)::DOUBLE AS is_transfrontalier
    FROM ${working_rows}
    WHERE duree_minutes > 0 AND emission_co2_kg >= 0)
SELECT *,
       (duree_minutes - avg(duree_minutes) OVER ())
           / coalesce(nullif(stddev_pop(duree_minutes) OVER (), 0), 1) AS duree_minutes_z,
       (heure_decimale - avg(heure_decimale) OVER ())
           / coalesce(nullif(stddev_pop(heure_decimale) OVER (), 0), 1) AS heure_decimale_z
FROM derived
