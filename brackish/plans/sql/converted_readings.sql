-- The published readings, still with the row and column that each came from.
-- uses: identified_readings
SELECT *
FROM (
    SELECT reading.* REPLACE (
        CASE WHEN to_liver THEN value * perch WHEN to_lipid THEN per_lipid ELSE value END AS value,
        CASE WHEN to_liver THEN 'Liver' ELSE organ END AS organ,
        CASE WHEN to_lipid THEN 'ng.g-1.lw-1' ELSE unit END AS unit
    )
    FROM identified_readings AS reading
    LEFT JOIN (SELECT * FROM tissue_factors WHERE NOT isnan(perch)) USING (contaminant)
)
WHERE NOT isnan(value)
