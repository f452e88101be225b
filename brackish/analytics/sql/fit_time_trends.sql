-- uses: comparable_measurements
WITH points AS (
    SELECT station_name, contaminant, species_en, organ, unit, year, avg(ln(value)) AS level
    FROM comparable_measurements
    WHERE value > 0 AND station_name IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT
        station_name, contaminant, species_en, organ, unit,
        count(*) AS years,
        max(year) AS last_year,
        regr_slope(level, year) AS slope,
        regr_intercept(level, year) AS intercept
    FROM points
    GROUP BY ALL
    HAVING years >= 3
)
SELECT
    station_name, contaminant, species_en, organ, unit, years, last_year,
    exp(slope) AS yearly_factor,
    exp(intercept + slope * last_year) AS fitted_level,
    exp(sqrt(sum((level - intercept - slope * year) ^ 2) / (count(*) - 2))) AS scatter
FROM points
JOIN lines USING (station_name, contaminant, species_en, organ, unit)
GROUP BY ALL
