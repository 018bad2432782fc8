WITH labelled AS ${labelled_training_rows},
train_classes AS (
    SELECT classe_substitution, count(*) AS size
    FROM labelled WHERE split_classif = 'train' GROUP BY ALL),
counts AS (
    SELECT (SELECT count(*) FROM training_set) AS n_rows,
           (SELECT count(*) FROM training_set WHERE split_classif IN ('train', 'val', 'test'))
               AS n_inside,
           count(*) FILTER (split_classif = 'train') AS n_train,
           count(*) FILTER (split_classif = 'val') AS n_val,
           count(*) FILTER (split_classif = 'test') AS n_test,
           count(*) FILTER (size IS NULL) AS n_unseen_class,
           coalesce(min(size), 0) AS smallest_train_class
    FROM labelled LEFT JOIN train_classes USING (classe_substitution))
SELECT n_rows, n_rows - n_inside AS n_outside, n_inside - n_train - n_val - n_test AS n_no_class,
       n_train, n_val, n_test, n_unseen_class, smallest_train_class,
       least(n_train, n_val, n_test) > 0 AND n_unseen_class = 0 AS is_valid
FROM counts
