-- uses: harmonise_observations
WITH years AS (
    SELECT
        station_name, species_en, substance_group, year,
        count(*) AS results,
        year - rank() OVER (PARTITION BY station_name, species_en, substance_group ORDER BY year)
            AS run
    FROM harmonise_observations
    WHERE station_name IS NOT NULL
    GROUP BY station_name, species_en, substance_group, year
),
runs AS (
    SELECT
        station_name, species_en, substance_group,
        min(year) AS first_year,
        max(year) AS last_year,
        sum(results)::bigint AS results
    FROM years
    GROUP BY station_name, species_en, substance_group, run
)
SELECT
    *,
    first_year - 1 - lag(last_year) OVER (
        PARTITION BY station_name, species_en, substance_group ORDER BY first_year
    ) AS gap_before
FROM runs
