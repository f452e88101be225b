-- uses: comparable_measurements, harmonise_wide_sheet
WITH sheet AS (
    SELECT
        station_name, year, contaminant, organ, unit, count(*) AS results, median(value) AS median
    FROM harmonise_wide_sheet
    WHERE value > 0 AND isfinite(value) AND year IS NOT NULL AND organ IS NOT NULL
        AND unit IS NOT NULL
    GROUP BY ALL
),
background AS (
    SELECT year, contaminant, organ, unit, count(*) AS results, median(value) AS median
    FROM comparable_measurements
    WHERE value > 0 AND species_en = 'perch' AND laboratory = 'Reference'
    GROUP BY ALL
)
SELECT
    sheet.*,
    coalesce(background.results, 0) AS reference_results,
    background.median AS reference_median,
    sheet.median / background.median AS ratio
FROM sheet
LEFT JOIN background USING (year, contaminant, organ, unit)
