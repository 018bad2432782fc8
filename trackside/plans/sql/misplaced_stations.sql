WITH links AS (
    SELECT unnest([id_gare_depart, id_gare_arrivee]) AS id_gare, count(*) AS size,
           min(distance_km) / avg(duree_minutes) * 60 > 400 AS is_impossible
    FROM ${database_services}
    WHERE is_valid AND distance_km > 0
    GROUP BY id_gare_depart, id_gare_arrivee)
SELECT id_gare, nom_officiel, latitude, longitude, count(*) AS n_links,
       count(*) FILTER (is_impossible) AS n_impossible_links, sum(size)::BIGINT AS n_services
FROM links JOIN gare USING (id_gare)
GROUP BY ALL
HAVING 2 * n_impossible_links > n_links
