SELECT row_number() OVER (ORDER BY count(*) DESC, paire_pays)::INT AS rank, paire_pays,
       count(*) AS n, 100 * n / (SELECT count(*) FROM service_export) AS pct
FROM service_export
WHERE paire_pays IS NOT NULL
GROUP BY paire_pays
QUALIFY rank <= 10
