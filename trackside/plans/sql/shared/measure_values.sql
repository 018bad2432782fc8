-- The working file's three measures as (column_name, x), with a null x so that none is absent.
SELECT unnest(['duree_minutes', 'distance_km', 'emission_co2_kg']) AS column_name,
       unnest([duree_minutes, distance_km, emission_co2_kg]) AS x
FROM ${working_rows}
UNION ALL
SELECT unnest(['duree_minutes', 'distance_km', 'emission_co2_kg']), NULL
