SELECT split, n_rows, 100 * n_rows / nullif(total, 0) AS pct
FROM (SELECT total, unnest(['train', 'val', 'test']) AS split,
             unnest([total - held_out, held_out // 2, held_out - held_out // 2]) AS n_rows
      FROM (SELECT count(*) AS total, (3 * total + 9) // 10 AS held_out FROM ${prepared_rows}))
