SELECT nom_officiel_dep, nom_officiel_arr, count(*) AS nb_services,
       median(duree_minutes) AS duree_med, median(distance_km) AS distance_med,
       median(emission_co2_kg) AS co2_med
FROM ${working_rows}
WHERE nom_officiel_dep IS NOT NULL AND nom_officiel_arr IS NOT NULL
GROUP BY ALL
