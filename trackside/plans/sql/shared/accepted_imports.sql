FROM historique_import
WHERE lower(statut) IN ('succès', 'succes', 'partiel')
