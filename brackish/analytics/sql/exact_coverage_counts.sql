-- The figures that the approximate coverage counts estimate.
-- uses: translated_observations
SELECT
    contaminant_code,
    year,
    count(*) AS results,
    count(DISTINCT sample_id) AS samples,
    count(DISTINCT provplatsnamn) AS stations
FROM translated_observations
WHERE in_scope AND contaminant_code IS NOT NULL
GROUP BY contaminant_code, ROLLUP (year)
