-- uses: sheet_samples
SELECT
    row_id, row_number() OVER (ORDER BY station_name, row_id) AS sort_position, station_name,
    specimen_id
FROM sheet_samples
WHERE is_chosen
