-- uses: comparable_measurements
WITH levels AS (
    SELECT
        station_name, contaminant, species_en, organ, unit, year,
        quantile_disc(value, 0.5) AS level
    FROM comparable_measurements
    WHERE station_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    station_name, contaminant, species_en, organ, unit,
    count(DISTINCT earlier.year) + 1 AS years,
    sum(sign(later.level - earlier.level))::bigint AS kendall_s,
    quantile_disc((later.level - earlier.level) / (later.year - earlier.year), 0.5) AS sen_slope
FROM levels AS earlier
JOIN levels AS later USING (station_name, contaminant, species_en, organ, unit)
WHERE earlier.year < later.year
GROUP BY ALL
HAVING years >= 4
