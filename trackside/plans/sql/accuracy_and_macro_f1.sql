WITH predictions AS ${holdout_predictions}
SELECT id_model, sum(support)::BIGINT AS n, sum(correct) / n AS accuracy, avg(f1) AS f1_macro
FROM ${class_measures}
GROUP BY id_model
