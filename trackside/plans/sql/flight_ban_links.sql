SELECT id_gare_depart, id_gare_arrivee, nom_officiel_dep, nom_officiel_arr,
       code_pays_dep, code_pays_arr, distance_km,
       count(*) AS nb_services, count(*) FILTER (duree_minutes < 150) AS n_fast_services,
       min(duree_minutes) AS fastest_minutes,
       upper(trim(code_pays_dep)) = upper(trim(code_pays_arr)) AS is_domestic,
       upper(trim(code_pays_dep)) = 'FR' AND upper(trim(code_pays_arr)) = 'FR' AS under_french_ban
FROM ${database_services}
WHERE is_valid AND distance_km >= 300 AND distance_km / duree_minutes * 60 <= 400
GROUP BY ALL
HAVING n_fast_services > 0
