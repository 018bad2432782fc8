-- Per model and class of the enclosing query's `predictions`: tallies, F1 and rank-sum AUC.
WITH ranked AS (
    SELECT id_model, name AS label,
           classe_substitution = name AS is_actual,
           prediction = name AS is_predicted,
           rank() OVER (PARTITION BY id_model, name ORDER BY p[number])
               + (count(*) OVER (PARTITION BY id_model, name, p[number]) - 1) / 2 AS mean_rank
    FROM (SELECT *, unnest([1, 2, 3]) AS number FROM predictions) JOIN ${classes} USING (number))
SELECT id_model, label,
       count(*) FILTER (is_actual) AS support,
       count(*) FILTER (is_predicted) AS predicted,
       count(*) FILTER (is_actual AND is_predicted) AS correct,
       2 * correct / nullif(support + predicted, 0) AS f1,
       (sum(mean_rank) FILTER (is_actual) - support * (support + 1) / 2)
           / nullif(support * (count(*) - support), 0) AS auc
FROM ranked
GROUP BY id_model, label
