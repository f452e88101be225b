-- uses: converted_readings
WITH identified AS (
    SELECT sheet_column, bool_or(to_liver) AS to_liver FROM identified_readings GROUP BY ALL
),
published AS (SELECT DISTINCT row_id, sheet_column, true AS is_published FROM converted_readings)
SELECT
    sheet_column,
    CASE
        WHEN NOT is_chosen THEN 'other_station'
        WHEN kept IS NULL THEN 'not_selected'
        WHEN NOT kept THEN 'pruned'
        WHEN to_liver IS NULL THEN 'unknown_name'
        WHEN is_published THEN 'published'
        WHEN to_liver THEN 'no_factor'
        ELSE 'no_fat'
    END AS outcome,
    count(*) AS readings
FROM unpivot_measurements
JOIN sheet_samples USING (row_id)
LEFT JOIN sheet_detection_profile USING (sheet_column)
LEFT JOIN identified USING (sheet_column)
LEFT JOIN published USING (row_id, sheet_column)
GROUP BY ALL
