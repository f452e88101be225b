-- uses: unpivot_measurements, heading_parts
SELECT row_id, sheet_column, reading, contaminant
FROM unpivot_measurements
JOIN heading_parts USING (sheet_column)
