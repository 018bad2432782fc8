WITH counts AS (
    SELECT column_name, coalesce(value, '(manquant)') AS value, count(*) AS n
    FROM (SELECT unnest(['type_train', 'type_liaison_dep', 'code_pays_dep', 'code_pays_arr'])
                     AS column_name,
                 unnest([type_train, type_liaison_dep, code_pays_dep, code_pays_arr]) AS value
          FROM service_export)
    GROUP BY ALL)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INT AS rank, value, n
FROM counts
QUALIFY rank <= 8
