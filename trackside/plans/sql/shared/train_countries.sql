SELECT side, country,
       row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, country) = 1 AS is_mode
FROM (SELECT unnest(['dep', 'arr']) AS side, unnest([code_pays_dep, code_pays_arr]) AS country
      FROM ${labelled_training_rows} WHERE split_classif = 'train')
WHERE country IS NOT NULL
GROUP BY side, country
