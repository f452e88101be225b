-- uses: identified_readings
SELECT row_id, sheet_column, contaminant, value, perch AS tc
FROM identified_readings
LEFT JOIN (SELECT * FROM tissue_factors WHERE NOT isnan(perch)) USING (contaminant)
