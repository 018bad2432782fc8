-- The quotas by largest remainder. They hold as long as no stage meets a class with a single row.
WITH sizes AS (
    SELECT name, count(distance_km) AS size, sum(size) OVER () AS total,
           (3 * total + 9) // 10 AS held_out
    FROM ${classes}
    LEFT JOIN ${prepared_rows} ON number = 1 + (distance_km >= 300)::INT + (distance_km >= 500)::INT
    GROUP BY name),
train_shares AS (
    SELECT *, (total - held_out) * size // greatest(total, 1) AS whole,
           (total - held_out) * size % greatest(total, 1) AS remainder
    FROM sizes),
trained AS (
    SELECT name, size, held_out,
           whole + (row_number() OVER (ORDER BY remainder DESC, name)
                    <= total - held_out - sum(whole) OVER ())::INT AS train
    FROM train_shares),
val_shares AS (
    SELECT *, held_out // 2 * (size - train) // greatest(held_out, 1) AS whole,
           held_out // 2 * (size - train) % greatest(held_out, 1) AS remainder
    FROM trained),
quotas AS (
    SELECT name, size, train,
           whole + (row_number() OVER (ORDER BY remainder DESC, name)
                    <= held_out // 2 - sum(whole) OVER ())::INT AS val,
           bool_and(size <> 1 AND size - train <> 1) OVER () AS stratified
    FROM val_shares)
SELECT unnest(['train', 'val', 'test']) AS split_classif, name AS classe_substitution,
       unnest([train, val, size - train - val])::BIGINT AS n_rows, stratified
FROM quotas
