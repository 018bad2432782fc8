SELECT id_trajet, duree_minutes, emission_co2_kg, nullif(heure_depart, '') AS heure_depart,
       distance_km, nullif(COLUMNS('^(type|nom|code|paire|operateur).*'), '') AS '\0'
FROM ${working_rows}
