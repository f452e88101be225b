-- uses: comparable_measurements
SELECT
    sample_id, station_name, date, contaminant, species_en, organ, unit, value,
    quantile_disc(value, 0.5) OVER series AS series_median,
    value / series_median AS ratio
FROM comparable_measurements
WHERE value > 0 AND NOT is_censored
WINDOW series AS (PARTITION BY contaminant, species_en, organ, unit)
QUALIFY count(*) OVER series >= 10 AND (ratio > 100 OR ratio < 0.01)
