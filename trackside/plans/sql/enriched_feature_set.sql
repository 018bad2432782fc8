SELECT id_trajet,
       (COLUMNS('^(duree_minutes|heure_decimale|distance_km|vitesse_kmh)$')
           - avg(COLUMNS('^(duree_minutes|heure_decimale|distance_km|vitesse_kmh)$')) OVER ())
       / coalesce(nullif(
           stddev_pop(COLUMNS('^(duree_minutes|heure_decimale|distance_km|vitesse_kmh)$')) OVER (),
           0), 1) AS '\1_z',
       is_nuit
FROM (SELECT id_trajet, duree_minutes, heure_decimale, distance_km, vitesse_kmh, is_nuit
      FROM ${prepared_rows}
      WHERE heure_decimale IS NOT NULL AND distance_km IS NOT NULL)
