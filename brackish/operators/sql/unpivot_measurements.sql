SELECT row_id, sheet_column, reading
FROM (
    UNPIVOT (SELECT row_id, COLUMNS('^m[0-9]{3}$') FROM fish_sheet)
    ON COLUMNS(* EXCLUDE row_id) INTO NAME sheet_column VALUE reading
)
WHERE NOT isnan(reading)
