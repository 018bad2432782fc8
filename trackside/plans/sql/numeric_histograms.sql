WITH binned AS (
    SELECT column_name, n_bins,
           min(x) OVER histogram AS low, max(x) OVER histogram AS high,
           if(low = high, 0, least(floor(n_bins * (x - low) / (high - low) + 1e-9), n_bins - 1))
               AS own_bin
    FROM ${measure_values}
    JOIN (VALUES ('duree_minutes', 50), ('distance_km', 50), ('emission_co2_kg', 50),
                 ('distance_km', 60)) AS wanted(column_name, n_bins) USING (column_name)
    WHERE x IS NOT NULL
    WINDOW histogram AS (PARTITION BY column_name, n_bins)),
bins AS (
    SELECT *, unnest(range(n_bins))::INT AS bin
    FROM (SELECT column_name, n_bins, low, high, histogram(own_bin::INT) AS counts
          FROM binned GROUP BY ALL))
SELECT column_name, n_bins, bin,
       low + bin * (high - low) / n_bins AS lower_edge,
       low + (bin + 1) * (high - low) / n_bins AS upper_edge,
       coalesce(counts[bin], 0)::BIGINT AS n
FROM bins
