SELECT *, false AS is_mode FROM ${train_scalings}
UNION ALL
SELECT (3 + row_number() OVER (ORDER BY side DESC, country))::INT,
       'code_pays_' || side || '_' || country, NULL, NULL, NULL, is_mode
FROM ${train_countries}
