SELECT row_number() OVER (ORDER BY working)::INT AS rank, *
FROM (FROM ${working_rows} ORDER BY ALL NULLS LAST LIMIT 5) AS working
