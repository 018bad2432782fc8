WITH model AS ${active_model},
coefficients AS (
    SELECT key AS feature, (value -> 'coef')::DOUBLE[] AS coef
    FROM json_each((SELECT model FROM model), '$.numeric')
    UNION ALL
    SELECT key || '_' || unnest(map_keys(countries)), unnest(map_values(countries))
    FROM (SELECT key, (value -> 'coef')::MAP(VARCHAR, DOUBLE[]) AS countries
          FROM json_each((SELECT model FROM model), '$.categorical'))),
weighed AS (
    SELECT feature, round(list_avg(list_transform(coef, lambda c: abs(c))), 6) AS importance
    FROM coefficients)
SELECT row_number() OVER (ORDER BY importance DESC, feature)::INT AS rank, *
FROM weighed
QUALIFY rank <= 20
