WITH cells AS (
    SELECT sheet_column, cell IS NOT NULL AS is_reading, is_reading AS is_usable
    FROM (SELECT lokal, vattenforekomst, art, notering, poolat_prov FROM fish_sheet)
        UNPIVOT INCLUDE NULLS (cell FOR sheet_column IN (COLUMNS(*)))
    UNION ALL
    SELECT sheet_column, NOT isnan(cell) AS is_reading, is_reading AND cell >= 0
    FROM (
        SELECT * EXCLUDE (row_id, lokal, vattenforekomst, art, notering, poolat_prov)
        FROM fish_sheet
    ) UNPIVOT INCLUDE NULLS (cell FOR sheet_column IN (COLUMNS(*)))
)
SELECT
    sheet_column,
    count(*) FILTER (is_reading) AS readings,
    count(*) FILTER (is_usable) AS non_negative,
    non_negative > 0 AS kept
FROM sheet_headers
LEFT JOIN cells USING (sheet_column)
GROUP BY sheet_column
