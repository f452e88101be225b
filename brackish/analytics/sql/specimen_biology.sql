-- uses: identify_results
SELECT
    specimen_id,
    avg(value) FILTER (contaminant = 'body_length') AS length_cm,
    avg(value) FILTER (contaminant = 'body_mass') AS mass_g,
    avg(value) FILTER (contaminant = 'age_years') AS age_years,
    100 * mass_g / length_cm ^ 3 AS condition_factor
FROM identify_results
WHERE specimen_id IS NOT NULL
    AND value > 0
    AND isfinite(value)
    AND contaminant IN ('body_length', 'body_mass', 'age_years')
GROUP BY specimen_id
