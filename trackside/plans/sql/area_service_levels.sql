WITH calls AS (
    SELECT id_gare, count(*) AS n
    FROM (SELECT unnest([id_gare_depart, id_gare_arrivee]) AS id_gare
          FROM ${database_services} WHERE is_valid)
    GROUP BY id_gare),
areas AS (
    SELECT south_latitude, west_longitude, count(*) AS n_stations,
           n_stations - count(n) AS n_unserved_stations, coalesce(sum(n), 0)::BIGINT AS n_calls,
           n_calls / n_stations AS calls_per_station
    FROM ${station_areas} LEFT JOIN calls USING (id_gare)
    GROUP BY south_latitude, west_longitude)
SELECT *, 100 * calls_per_station / nullif(median(calls_per_station) OVER (), 0) AS pct_of_median,
       coalesce(pct_of_median < 50, n_calls = 0) AS is_poorly_served
FROM areas
