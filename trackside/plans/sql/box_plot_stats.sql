WITH fenced AS (
    SELECT *,
           quantile_cont(x, 0.25) OVER (PARTITION BY column_name) AS q1,
           quantile_cont(x, 0.75) OVER (PARTITION BY column_name) AS q3,
           x < q1 - 1.5 * (q3 - q1) - 1e-9 AS is_below,
           x > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_above
    FROM ${measure_values})
SELECT column_name, count(x) AS n, min(q1) AS q1, median(x) AS median, min(q3) AS q3,
       min(x) FILTER (NOT is_below AND NOT is_above) AS whisker_low,
       max(x) FILTER (NOT is_below AND NOT is_above) AS whisker_high,
       count(x) FILTER (is_below) AS n_below,
       count(x) FILTER (is_above) AS n_above
FROM fenced
GROUP BY column_name
