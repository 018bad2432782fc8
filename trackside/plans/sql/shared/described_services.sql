-- Every row of the enclosing query's `services` with its stations and all that follows from them.
WITH stations AS ${finite_stations},
joined AS (
    SELECT s.* EXCLUDE (duree_minutes, emission_co2_kg),
           CASE WHEN regexp_full_match(duree_minutes, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(duree_minutes AS DOUBLE))
                THEN duree_minutes::DOUBLE END AS duree_minutes,
           CASE WHEN isfinite(emission_co2_kg) THEN emission_co2_kg END AS emission_co2_kg,
           CASE WHEN regexp_full_match(heure_depart[:8], '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                THEN split_part(heure_depart, ':', 1)::INT
                     + split_part(heure_depart, ':', 2)::INT / 60 END AS heure_decimale,
           d.id_gare IS NOT NULL AND a.id_gare IS NOT NULL AS has_known_stations,
           d.nom_officiel AS nom_officiel_dep, a.nom_officiel AS nom_officiel_arr,
           d.code_pays AS code_pays_dep, a.code_pays AS code_pays_arr,
           d.type_liaison AS type_liaison_dep,
           sin(radians(a.latitude - d.latitude) / 2) ** 2
               + cos(radians(d.latitude)) * cos(radians(a.latitude))
               * sin(radians(a.longitude - d.longitude) / 2) ** 2 AS haversine
    FROM services s
    LEFT JOIN stations d ON d.id_gare = s.id_gare_depart
    LEFT JOIN stations a ON a.id_gare = s.id_gare_arrivee)
SELECT *,
       coalesce(duree_minutes > 0 AND emission_co2_kg >= 0, false) AS is_valid,
       coalesce(heure_decimale >= 22 OR heure_decimale < 6, true)::INT AS is_nuit,
       (code_pays_dep <> code_pays_arr)::DOUBLE AS is_transfrontalier,
       CASE WHEN haversine IS NOT NULL
            THEN 2 * 6371 * asin(sqrt(greatest(0, least(1, haversine)))) END AS distance_km,
       CASE WHEN distance_km < 300 THEN 'non_pertinent'
            WHEN distance_km < 500 THEN 'substitution_difficile'
            WHEN distance_km >= 500 THEN 'substitution_possible' END AS classe_substitution
FROM joined
