WITH services AS (FROM trajet)
FROM ${described_services}
