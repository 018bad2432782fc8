-- The prepared rows that have an hour, each with the nearest standard centre and its distance.
WITH measured AS (
    SELECT *,
           list_transform(
               [[-0.5, 0, 0], [1.5, 0, 0], [0, 1.2, 0], [0, -1.5, 1]]::DOUBLE[][],
               lambda centre: list_distance(centre, [duree_minutes_z, heure_decimale_z, is_nuit])
           ) AS distances
    FROM ${prepared_rows}
    WHERE heure_decimale IS NOT NULL)
SELECT *,
       (list_position(distances, list_min(distances)) - 1)::INT AS family,
       list_min(distances) AS atypicality
FROM measured
