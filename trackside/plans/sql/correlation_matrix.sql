WITH measures AS (
    SELECT ['duree_minutes', 'distance_km', 'emission_co2_kg'] AS names, numbers
    FROM (SELECT [duree_minutes, distance_km, emission_co2_kg] AS numbers FROM ${working_rows}
          UNION ALL SELECT [NULL, NULL, NULL])),
pairs AS (
    SELECT column_a, a, unnest(names) AS column_b, unnest(numbers) AS b
    FROM (SELECT *, unnest(names) AS column_a, unnest(numbers) AS a FROM measures))
SELECT column_a, column_b, count(a + b) AS n, nullif(corr(a, b), 'NaN') AS correlation
FROM pairs
GROUP BY column_a, column_b
