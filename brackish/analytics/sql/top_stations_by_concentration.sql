-- uses: comparable_measurements
SELECT
    contaminant, species_en, organ, unit,
    row_number() OVER (
        PARTITION BY contaminant, species_en, organ, unit ORDER BY median DESC, station_name
    )::int AS place,
    station_name, results, median
FROM (
    SELECT
        contaminant, species_en, organ, unit, station_name,
        count(*) AS results,
        quantile_disc(value, 0.5) AS median
    FROM comparable_measurements
    WHERE NOT is_censored AND station_name IS NOT NULL
    GROUP BY ALL
)
WHERE results >= 3
QUALIFY place <= 10
