-- uses: harmonise_wide_sheet
SELECT * REPLACE (nullif(cas_number, '') AS cas_number) FROM harmonise_wide_sheet
