SELECT * REPLACE (
    CASE WHEN isfinite(duree_minutes) THEN duree_minutes END AS duree_minutes,
    CASE WHEN isfinite(heure_decimale) THEN heure_decimale END AS heure_decimale,
    CASE WHEN isfinite(is_transfrontalier) THEN is_transfrontalier END AS is_transfrontalier)
FROM training_set
WHERE split_classif IN ('train', 'val', 'test')
  AND classe_substitution IN (SELECT name FROM ${classes})
