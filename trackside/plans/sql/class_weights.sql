WITH labelled AS ${labelled_training_rows},
counts AS (
    SELECT scope, classe_substitution, count(*) AS n
    FROM labelled
    JOIN (VALUES ('train', 'train'), ('train_val', 'train'), ('train_val', 'val'))
        AS scopes(scope, split_classif) USING (split_classif)
    GROUP BY ALL),
numbered AS (
    SELECT classe_substitution, row_number() OVER (ORDER BY classe_substitution) - 1 AS number
    FROM counts WHERE scope = 'train')
SELECT scope, classe_substitution, number::INT AS class_index, n,
       avg(n) OVER (PARTITION BY scope) / n AS weight
FROM counts LEFT JOIN numbered USING (classe_substitution)
