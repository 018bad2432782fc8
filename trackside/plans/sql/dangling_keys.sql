SELECT reference, id AS missing_id, count(*) AS n_services, min(id_trajet) AS first_service
FROM ${id_uses}
WHERE id IS NOT NULL AND NOT is_known
GROUP BY reference, id
