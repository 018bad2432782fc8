SELECT column_name, n_rows - n_present AS n_missing, 100 * n_missing / n_rows AS pct_missing,
       row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS rank
FROM ${column_profile}
WHERE n_missing * 2000 > n_rows
