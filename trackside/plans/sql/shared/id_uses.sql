-- Each service's four ids, and whether their tables hold them.
SELECT id_trajet,
       unnest(['id_gare_depart', 'id_gare_arrivee', 'id_ligne', 'id_operateur']) AS reference,
       unnest([id_gare_depart, id_gare_arrivee, t.id_ligne, t.id_operateur]) AS id,
       unnest([d.id_gare, a.id_gare, l.id_ligne, o.id_operateur]) IS NOT NULL AS is_known
FROM trajet t
LEFT JOIN gare d ON d.id_gare = id_gare_depart
LEFT JOIN gare a ON a.id_gare = id_gare_arrivee
LEFT JOIN ligne l ON l.id_ligne = t.id_ligne
LEFT JOIN operateur o ON o.id_operateur = t.id_operateur
