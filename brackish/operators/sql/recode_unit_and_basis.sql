-- uses: unpivot_measurements, heading_parts
SELECT row_id, sheet_column, reading, unit
FROM unpivot_measurements
JOIN heading_parts USING (sheet_column)
