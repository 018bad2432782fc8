WITH labelled AS (
    SELECT classe_substitution,
           {duree_minutes: duree_minutes, heure_decimale: heure_decimale, is_nuit: is_nuit,
            is_transfrontalier: is_transfrontalier, code_pays_dep: code_pays_dep,
            code_pays_arr: code_pays_arr} AS id
    FROM ${database_services}
    WHERE is_valid AND distance_km IS NOT NULL),
-- Equal features are scored once, so that they tie whatever the order of a sum.
features AS (SELECT DISTINCT id, id.* FROM labelled),
predictions AS (
    SELECT classe_substitution, scored.*
    FROM labelled
    JOIN ${linear_predictions} AS scored ON scored.id IS NOT DISTINCT FROM labelled.id)
SELECT (SELECT id_model FROM ${active_model}) AS id_model,
       coalesce(sum(support), 0)::BIGINT AS n,
       sum(correct) / sum(support) AS accuracy,
       avg(f1) AS f1_macro,
       sum(auc * support) / sum(support) FILTER (auc IS NOT NULL) AS roc_auc_ovr_weighted
FROM ${class_measures}
