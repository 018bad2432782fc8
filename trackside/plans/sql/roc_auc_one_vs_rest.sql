WITH predictions AS ${holdout_predictions},
per_class AS (SELECT id_model, label, support, auc FROM ${class_measures})
FROM per_class
UNION ALL
SELECT id_model, 'weighted', sum(support)::BIGINT,
       sum(auc * support) / sum(support) FILTER (auc IS NOT NULL)
FROM per_class GROUP BY id_model
