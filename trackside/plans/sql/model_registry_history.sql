SELECT id_model, model_name, n_rows_train,
       try_cast(stored ->> 'accuracy' AS DOUBLE) AS accuracy,
       try_cast(stored ->> 'f1_macro' AS DOUBLE) AS f1_macro,
       try_cast(stored ->> 'roc_auc_ovr_weighted' AS DOUBLE) AS roc_auc_ovr_weighted,
       list_sum(flatten(try_cast(stored -> 'confusion_matrix' AS BIGINT[][])))::BIGINT AS n_test,
       id_model IS NOT DISTINCT FROM max(id_model) FILTER (is_active) OVER () AS is_current
FROM (SELECT *, try_cast(metrics AS JSON) AS stored FROM model_artifact)
