-- The working file with null for every non-finite number.
SELECT * REPLACE (
    CASE WHEN isfinite(duree_minutes) THEN duree_minutes END AS duree_minutes,
    CASE WHEN isfinite(emission_co2_kg) THEN emission_co2_kg END AS emission_co2_kg,
    CASE WHEN isfinite(distance_km) THEN distance_km END AS distance_km)
FROM service_export
