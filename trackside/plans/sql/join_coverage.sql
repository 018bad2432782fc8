SELECT reference,
       count(id_trajet) FILTER (id IS NULL) AS n_null,
       count(id) FILTER (NOT is_known) AS n_unknown,
       count(id) FILTER (is_known) AS n_matched,
       100 * (n_null + n_unknown) / nullif(count(id_trajet), 0) AS pct_unmatched
FROM unnest(['id_gare_depart', 'id_gare_arrivee', 'id_ligne', 'id_operateur']) AS names(reference)
LEFT JOIN ${id_uses} USING (reference)
GROUP BY reference
