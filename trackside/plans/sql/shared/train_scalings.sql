WITH numbers AS (
    SELECT unnest([0, 1, 2, 3]) AS position,
           unnest(['duree_minutes', 'heure_decimale', 'is_nuit', 'is_transfrontalier']) AS feature,
           unnest(listed) AS x, is_row
    FROM (SELECT [duree_minutes, heure_decimale, is_nuit, is_transfrontalier] AS listed,
                 true AS is_row
          FROM ${labelled_training_rows} WHERE split_classif = 'train'
          UNION ALL SELECT [], false)),
imputed AS (SELECT *, coalesce(median(x) OVER (PARTITION BY feature), 0) AS median FROM numbers)
SELECT position, feature, median,
       coalesce(avg(coalesce(x, median)) FILTER (is_row), 0) AS mean,
       coalesce(nullif(stddev_pop(coalesce(x, median)) FILTER (is_row), 0), 1) AS scale
FROM imputed
GROUP BY ALL
