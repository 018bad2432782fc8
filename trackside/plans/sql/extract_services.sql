WITH stations AS ${finite_stations}
SELECT id_trajet, duree_minutes,
       CASE WHEN isfinite(emission_co2_kg) THEN emission_co2_kg END AS emission_co2_kg,
       heure_depart, d.code_pays AS code_pays_dep, a.code_pays AS code_pays_arr,
       d.latitude AS lat_dep, d.longitude AS lon_dep, a.latitude AS lat_arr, a.longitude AS lon_arr
FROM trajet
LEFT JOIN stations d ON d.id_gare = id_gare_depart
LEFT JOIN stations a ON a.id_gare = id_gare_arrivee
