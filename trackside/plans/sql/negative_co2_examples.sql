SELECT row_number() OVER (
           ORDER BY id_trajet, emission_co2_kg, duree_minutes NULLS LAST, distance_km NULLS LAST
       )::INT AS rank,
       id_trajet, duree_minutes, emission_co2_kg, distance_km
FROM ${working_rows}
WHERE emission_co2_kg < 0
QUALIFY rank <= 5
