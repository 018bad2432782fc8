SELECT threshold_km, n, 100 * n / nullif(n_rows, 0) AS pct
FROM (SELECT unnest([300, 500, 800]) AS threshold_km,
             unnest([count(*) FILTER (distance_km >= 300), count(*) FILTER (distance_km >= 500),
                     count(*) FILTER (distance_km >= 800)]) AS n,
             count(*) AS n_rows
      FROM ${working_rows})
