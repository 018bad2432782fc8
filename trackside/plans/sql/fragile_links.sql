WITH links AS (
    SELECT id_gare_depart, id_gare_arrivee, nom_officiel_dep, nom_officiel_arr, has_known_stations,
           count(*) AS nb_services, list_sort(list_distinct(list(floor(heure_decimale)))) AS served
    FROM ${database_services}
    WHERE is_valid AND id_gare_depart <> id_gare_arrivee
    GROUP BY ALL),
verdicts AS (
    SELECT id_gare, is_poorly_served
    FROM ${station_areas} JOIN ${area_service_levels} USING (south_latitude, west_longitude)),
assessed AS (
    SELECT links.* EXCLUDE (served),
           list_max(list_transform(
               served, lambda h, i: coalesce(served[i + 1], served[1] + 24) - h - 1))::INT
               AS longest_gap_hours,
           d.is_poorly_served AS poorly_served_dep, a.is_poorly_served AS poorly_served_arr,
           concat_ws(',',
               CASE WHEN nb_services <= quantile_cont(nb_services, 0.25) OVER ()
                    THEN 'few_services' END,
               CASE WHEN longest_gap_hours >= 12 THEN 'long_gap' END,
               CASE WHEN count(*) OVER (PARTITION BY id_gare_depart) = 1
                      OR count(*) OVER (PARTITION BY id_gare_arrivee) = 1 THEN 'only_link' END,
               CASE WHEN poorly_served_dep OR poorly_served_arr THEN 'poorly_served_area' END
           ) AS weaknesses
    FROM links
    LEFT JOIN verdicts d ON d.id_gare = id_gare_depart
    LEFT JOIN verdicts a ON a.id_gare = id_gare_arrivee)
SELECT * EXCLUDE (has_known_stations, weaknesses),
       len(string_split(weaknesses, ','))::INT AS n_weaknesses, weaknesses
FROM assessed
WHERE has_known_stations AND n_weaknesses >= 2
