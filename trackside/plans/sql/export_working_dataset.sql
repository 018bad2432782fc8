SELECT id_trajet, duree_minutes, emission_co2_kg, heure_depart, distance_km,
       CASE WHEN heure_decimale IS NOT NULL THEN if(is_nuit = 1, 'nuit', 'jour') END AS type_train,
       type_liaison_dep, nom_officiel_dep, nom_officiel_arr, code_pays_dep, code_pays_arr,
       code_pays_dep || '-' || code_pays_arr AS paire_pays, nom_ligne, o.nom AS operateur
FROM ${database_services}
LEFT JOIN ligne USING (id_ligne)
LEFT JOIN operateur o USING (id_operateur)
