WITH present AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM ${working_rows})
    ON COLUMNS(*) INTO NAME column_name VALUE n_present)
SELECT column_name, position::INT AS position,
       replace(lower(column_type), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM service_export) AS n_rows, n_present
FROM (SELECT *, row_number() OVER () AS position FROM (DESCRIBE service_export))
JOIN present USING (column_name)
