WITH signals AS (
    SELECT unnest(['duree_minutes', 'emission_co2_kg', 'vitesse_kmh', 'distance_from_speed'])
               AS signal,
           unnest(numbers) AS x, distance_km
    FROM (SELECT [duree_minutes, emission_co2_kg, vitesse_kmh, vitesse_kmh * duree_minutes / 60]
                     AS numbers, distance_km
          FROM ${prepared_rows}
          UNION ALL SELECT [], NULL))
SELECT signal, count(distance_km) AS n_rows, nullif(corr(x, distance_km), 'NaN') AS correlation,
       CASE WHEN signal = 'distance_from_speed' THEN round(median(abs(x - distance_km)), 6) END
           AS median_gap,
       signal IN ('duree_minutes', 'emission_co2_kg') AS allowed_as_feature
FROM signals
GROUP BY signal
