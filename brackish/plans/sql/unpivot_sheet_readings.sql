-- uses: sheet_detection_profile
SELECT
    row_id, sheet_column, specimen_id, station_name, year, number_individuals, fat_percentage,
    abs(reading) AS value,
    reading <= 0 AS is_censored
FROM unpivot_measurements
JOIN sheet_samples USING (row_id)
JOIN sheet_detection_profile USING (sheet_column)
WHERE is_chosen AND kept
