WITH services AS ${merge_imported_services}
SELECT id_trajet, duree_minutes, heure_decimale, is_nuit, is_transfrontalier, code_pays_dep,
       code_pays_arr, distance_km, classe_substitution
FROM ${described_services}
WHERE is_valid
