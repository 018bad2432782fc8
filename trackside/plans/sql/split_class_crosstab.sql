SELECT split_classif,
       count(*) FILTER (classe_substitution = 'non_pertinent') AS non_pertinent,
       count(*) FILTER (classe_substitution = 'substitution_difficile') AS substitution_difficile,
       count(*) FILTER (classe_substitution = 'substitution_possible') AS substitution_possible,
       count(classe_substitution) AS n_rows,
       100 * n_rows / nullif(sum(n_rows) OVER (), 0) AS pct,
       count(DISTINCT classe_substitution) = 3 AS all_classes
FROM unnest(['train', 'val', 'test']) AS splits(split_classif)
LEFT JOIN ${labelled_training_rows} USING (split_classif)
GROUP BY split_classif
