-- uses: unpivot_sheet_readings
SELECT row_id, sheet_column, value, 'Perch' AS species_en, 'Fish' AS class
FROM unpivot_sheet_readings
