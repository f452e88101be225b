-- uses: identified_readings
SELECT
    row_id, sheet_column, substance_group, fat_percentage,
    CASE WHEN to_lipid THEN per_lipid ELSE value END AS value,
    CASE WHEN to_lipid THEN 'ng.g-1.lw-1' ELSE unit END AS unit
FROM identified_readings
