-- uses: converted_readings
SELECT
    station_name,
    year,
    contaminant,
    count(*) AS pairs,
    geomean(ratio) AS typical_ratio,
    min(ratio) AS lowest_ratio,
    max(ratio) AS highest_ratio
FROM (
    SELECT
        station_name, year, contaminant, row_id,
        avg(value) FILTER (basis = 'vv') / avg(value) FILTER (basis = 'lipid') AS ratio
    FROM converted_readings
    WHERE unit = 'ng.g-1.lw-1' AND NOT is_censored AND value > 0 AND isfinite(value)
    GROUP BY ALL
)
WHERE ratio IS NOT NULL
GROUP BY station_name, year, contaminant
