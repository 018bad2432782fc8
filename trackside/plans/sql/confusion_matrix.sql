WITH predictions AS ${holdout_predictions},
models AS (
    SELECT DISTINCT id_model, (SELECT list(name) FROM ${classes}) AS names FROM predictions),
cells AS (
    SELECT id_model, classe_substitution, unnest(names) AS prediction
    FROM (SELECT *, unnest(names) AS classe_substitution FROM models))
SELECT id_model, classe_substitution AS actual, prediction AS predicted, count(p) AS n
FROM cells LEFT JOIN predictions USING (id_model, classe_substitution, prediction)
GROUP BY ALL
