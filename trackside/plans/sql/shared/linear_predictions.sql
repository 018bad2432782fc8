-- The active linear model applied to the enclosing query's `features`, whose key is `id`.
WITH model AS ${active_model},
numeric_terms AS (
    SELECT key AS feature, (value ->> 'median')::DOUBLE AS median,
           (value ->> 'mean')::DOUBLE AS mean, (value ->> 'scale')::DOUBLE AS scale,
           (value -> 'coef')::DOUBLE[] AS coef
    FROM json_each((SELECT model FROM model), '$.numeric')),
country_terms AS (
    SELECT key AS feature, value ->> 'mode' AS commonest,
           (value -> 'coef')::MAP(VARCHAR, DOUBLE[]) AS coef
    FROM json_each((SELECT model FROM model), '$.categorical')),
terms AS (
    SELECT id, (CASE WHEN isfinite(x) THEN x ELSE median END - mean) / scale AS factor, coef
    FROM (SELECT id,
                 unnest(['duree_minutes', 'heure_decimale', 'is_nuit', 'is_transfrontalier'])
                     AS feature,
                 unnest([duree_minutes, heure_decimale, is_nuit, is_transfrontalier]) AS x
          FROM features)
    JOIN numeric_terms USING (feature)
    UNION ALL
    SELECT id, 1, coef[coalesce(country, commonest)]
    FROM (SELECT id, unnest(['code_pays_dep', 'code_pays_arr']) AS feature,
                 unnest([code_pays_dep, code_pays_arr]) AS country
          FROM features)
    JOIN country_terms USING (feature)
    UNION ALL
    SELECT id, 1, (SELECT (model -> 'intercept')::DOUBLE[] FROM model) FROM features),
scores AS (
    SELECT id, [sum(factor * coef[1]), sum(factor * coef[2]), sum(factor * coef[3])] AS s
    FROM terms GROUP BY id),
odds AS (SELECT id, list_transform(s, lambda x: exp(x - list_max(s))) AS o FROM scores),
shares AS (SELECT id, list_transform(o, lambda x: x / list_sum(o)) AS p FROM odds)
SELECT id, (SELECT id_model FROM model) AS id_model,
       (SELECT list(name ORDER BY number) FROM ${classes})[list_position(p, list_max(p))]
           AS prediction,
       p[1] AS proba_non_pertinent,
       p[2] AS proba_substitution_difficile,
       p[3] AS proba_substitution_possible,
       p
FROM shares
