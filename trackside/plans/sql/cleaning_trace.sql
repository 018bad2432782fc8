WITH traced AS (
    SELECT id_trajet,
           CASE WHEN duree_minutes IS NULL THEN 'duration_missing'
                WHEN duree_minutes <= 0 THEN 'duration_not_positive'
                WHEN emission_co2_kg IS NULL THEN 'co2_missing'
                WHEN emission_co2_kg < 0 THEN 'co2_negative'
                ELSE 'kept' END AS outcome
    FROM ${database_services})
SELECT outcome, count(id_trajet) AS n_rows, 100 * n_rows / nullif(sum(n_rows) OVER (), 0) AS pct
FROM unnest(['duration_missing', 'duration_not_positive', 'co2_missing', 'co2_negative', 'kept'])
    AS outcomes(outcome)
LEFT JOIN traced USING (outcome)
GROUP BY outcome
