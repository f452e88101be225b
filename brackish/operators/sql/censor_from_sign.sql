-- uses: unpivot_measurements
SELECT row_id, sheet_column, abs(reading) AS value, reading <= 0 AS is_censored
FROM unpivot_measurements
