-- uses: comparable_measurements
SELECT
    floor(4 * latitude)::int AS cell_row,
    floor(2 * longitude)::int AS cell_col,
    contaminant, species_en, organ, unit,
    count(*) AS results,
    count(DISTINCT station_name) AS stations,
    exp(avg(ln(value))) AS geometric_mean,
    max(value) AS highest
FROM comparable_measurements
WHERE value > 0 AND station_name IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
GROUP BY ALL
