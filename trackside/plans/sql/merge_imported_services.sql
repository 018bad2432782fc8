WITH winners AS ${service_upsert_stream}
SELECT * REPLACE (CASE WHEN isfinite(emission_co2_kg) THEN emission_co2_kg END AS emission_co2_kg),
       NULL::BIGINT AS id_message
FROM trajet ANTI JOIN winners USING (id_trajet)
UNION ALL BY NAME
SELECT * EXCLUDE (date_maj) FROM winners
