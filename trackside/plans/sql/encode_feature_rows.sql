WITH scaled AS (
    SELECT row_id,
           list((CASE WHEN isfinite(x) THEN x ELSE median END - mean) / scale
                ORDER BY position) AS s
    FROM (SELECT row_id, unnest([0, 1, 2, 3]) AS position,
                 unnest([duree_minutes, heure_decimale, is_nuit, is_transfrontalier]) AS x
          FROM training_set)
    JOIN ${train_scalings} USING (position)
    GROUP BY row_id),
indicators AS (
    SELECT row_id,
           list(coalesce(own = country, is_mode)::INT ORDER BY country)
               FILTER (side = 'dep') AS dep,
           list(coalesce(own = country, is_mode)::INT ORDER BY country)
               FILTER (side = 'arr') AS arr
    FROM (SELECT row_id, unnest(['dep', 'arr']) AS side,
                 unnest([code_pays_dep, code_pays_arr]) AS own
          FROM training_set)
    JOIN ${train_countries} USING (side)
    GROUP BY row_id)
SELECT row_id, s[1] AS duree_minutes_s, s[2] AS heure_decimale_s, s[3] AS is_nuit_s,
       s[4] AS is_transfrontalier_s,
       coalesce(dep, []) AS dep_onehot, coalesce(arr, []) AS arr_onehot
FROM scaled LEFT JOIN indicators USING (row_id)
