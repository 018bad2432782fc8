WITH predictions AS ${holdout_predictions},
per_class AS (
    SELECT id_model, label, coalesce(correct / nullif(predicted, 0), 0) AS "precision",
           coalesce(correct / nullif(support, 0), 0) AS recall, coalesce(f1, 0) AS f1, support
    FROM ${class_measures})
FROM per_class
UNION ALL
SELECT id_model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM per_class GROUP BY id_model
UNION ALL
SELECT id_model, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM per_class GROUP BY id_model
