WITH counts AS (
    SELECT name, number, count(id_trajet) AS n
    FROM (FROM ${classes} UNION ALL SELECT NULL, 'non_etiquete')
    LEFT JOIN (FROM ${database_services} WHERE is_valid)
        ON name = coalesce(classe_substitution, 'non_etiquete')
    GROUP BY name, number)
SELECT name AS classe_substitution, number - 1 AS class_order, n,
       100 * n / nullif(sum(n) OVER (), 0) AS pct_of_valid,
       CASE WHEN number IS NOT NULL
            THEN 100 * n / nullif(sum(n) FILTER (number IS NOT NULL) OVER (), 0)
       END AS pct_of_labelled
FROM counts
