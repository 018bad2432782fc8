SELECT count(*) AS n_rows,
       nullif(corr(emission_co2_kg, duree_minutes), 'NaN') AS correlation,
       median(emission_co2_kg / duree_minutes) AS ratio_median,
       stddev_samp(emission_co2_kg / duree_minutes) AS ratio_std
FROM ${prepared_rows}
