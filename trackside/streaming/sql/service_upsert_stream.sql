SELECT id_trajet, id_message, date_maj, duree_minutes,
       CASE WHEN isfinite(emission_co2_kg) THEN emission_co2_kg END AS emission_co2_kg,
       heure_depart, id_gare_depart, id_gare_arrivee, id_ligne, id_operateur
FROM trajet_feed SEMI JOIN ${accepted_imports} USING (id_import)
WHERE id_trajet IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_trajet ORDER BY date_maj DESC NULLS LAST, id_message DESC) = 1
