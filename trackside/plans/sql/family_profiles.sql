SELECT family, count(id_trajet) AS nb, 100 * nb / nullif(sum(nb) OVER (), 0) AS pct,
       median(duree_minutes) AS duree_med, median(heure_decimale) AS heure_med,
       median(distance_km) AS distance_med, median(emission_co2_kg) AS co2_med,
       100 * avg(is_nuit) AS pct_nuit, 100 * avg(is_transfrontalier) AS pct_transfrontalier
FROM unnest([0, 1, 2, 3]) AS families(family)
LEFT JOIN ${standard_families} USING (family)
GROUP BY family
