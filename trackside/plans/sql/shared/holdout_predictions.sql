-- The usable held-out rows, with their probabilities as a list and their likeliest class.
SELECT id_model, classe_substitution,
       [proba_non_pertinent, proba_substitution_difficile, proba_substitution_possible] AS p,
       (SELECT list(name ORDER BY number) FROM ${classes})[list_position(p, list_max(p))]
           AS prediction
FROM scored_holdout
WHERE classe_substitution IN (SELECT name FROM ${classes})
  AND isfinite(proba_non_pertinent)
  AND isfinite(proba_substitution_difficile)
  AND isfinite(proba_substitution_possible)
