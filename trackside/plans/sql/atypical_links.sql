WITH links AS (
    SELECT nom_officiel_dep, nom_officiel_arr, count(*) AS nb_services,
           round(median(atypicality), 6) AS median_atypicality
    FROM ${standard_families}
    WHERE nom_officiel_dep IS NOT NULL AND nom_officiel_arr IS NOT NULL
    GROUP BY ALL)
SELECT row_number() OVER (
           ORDER BY median_atypicality DESC, nb_services DESC, nom_officiel_dep, nom_officiel_arr
       )::INT AS rank, *
FROM links
QUALIFY rank <= 50
