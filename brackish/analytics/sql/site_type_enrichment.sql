-- uses: comparable_measurements
WITH sites AS (
    SELECT
        contaminant, species_en, organ, unit, site_type,
        count(*) AS stations,
        exp(avg(log_level)) AS geometric_mean
    FROM (
        SELECT
            contaminant, species_en, organ, unit, laboratory AS site_type, station_name,
            avg(ln(value)) AS log_level
        FROM comparable_measurements
        WHERE value > 0 AND station_name IS NOT NULL AND laboratory IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT sites.*, sites.geometric_mean / background.geometric_mean AS enrichment
FROM sites
LEFT JOIN (FROM sites WHERE site_type = 'Reference') AS background
    USING (contaminant, species_en, organ, unit)
