-- uses: comparable_measurements
SELECT
    station_name, year, contaminant, species_en, organ, unit,
    count(*) AS results,
    count(*) FILTER (is_censored) AS censored,
    count(DISTINCT sample_id) AS samples,
    min(value) AS lowest,
    median(value) AS median,
    max(value) AS highest,
    exp(avg(CASE WHEN value > 0 THEN ln(value) END)) AS geometric_mean
FROM comparable_measurements
WHERE station_name IS NOT NULL
GROUP BY ALL
