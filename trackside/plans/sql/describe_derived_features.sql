WITH prepared AS ${prepared_rows},
features AS (
    SELECT unnest(['duree_minutes', 'heure_decimale', 'is_nuit', 'is_transfrontalier',
                   'distance_km', 'vitesse_kmh']) AS feature, unnest(numbers) AS x
    FROM (SELECT [duree_minutes, heure_decimale, is_nuit, is_transfrontalier, distance_km,
                  vitesse_kmh] AS numbers
          FROM prepared
          UNION ALL SELECT []))
SELECT feature, count(x) AS n, 100 * n / (SELECT nullif(count(*), 0) FROM prepared) AS pct_complete,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM features
GROUP BY feature
