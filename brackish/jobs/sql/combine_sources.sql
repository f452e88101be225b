-- uses: harmonise_observations, harmonise_wide_sheet
SELECT 'service' AS source, * FROM harmonise_observations
UNION ALL
SELECT 'sheet', * REPLACE (lower(species_en) AS species_en) FROM harmonise_wide_sheet
