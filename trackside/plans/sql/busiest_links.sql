WITH links AS (
    SELECT id_gare_depart, id_gare_arrivee, nom_officiel_dep, nom_officiel_arr,
           count(*) AS nb_services, median(duree_minutes) AS duree_med,
           median(emission_co2_kg) AS co2_med
    FROM ${database_services}
    WHERE has_known_stations
    GROUP BY ALL)
SELECT row_number() OVER (ORDER BY nb_services DESC, id_gare_depart, id_gare_arrivee)::INT AS rank,
       *
FROM links
QUALIFY rank <= 10
