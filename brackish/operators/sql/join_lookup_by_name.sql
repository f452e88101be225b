-- uses: identified_readings
SELECT row_id, sheet_column, contaminant, contaminant_code, substance_group, cas_number
FROM identified_readings
