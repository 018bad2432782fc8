SELECT coalesce(code_pays_dep, '(manquant)') AS code_pays_dep,
       coalesce(code_pays_arr, '(manquant)') AS code_pays_arr,
       coalesce(classe_substitution, 'non_etiquete') AS classe_substitution,
       count(*) AS n_services, sum(emission_co2_kg) AS co2_kg,
       co2_kg / sum(duree_minutes) AS co2_per_minute,
       co2_kg / nullif(sum(distance_km), 0) AS co2_per_km
FROM ${database_services}
WHERE is_valid
GROUP BY 1, 2, 3
