SELECT row_id, lokal, row_number() OVER (ORDER BY lokal NULLS LAST, row_id) AS sort_position
FROM fish_sheet
