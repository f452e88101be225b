-- The detected readings with what their heading and the lookup say about them.
-- uses: unpivot_sheet_readings, parse_sheet_headings
SELECT
    reading.*, basis, unit, organ, contaminant, unik_parameterkod AS contaminant_code,
    substance_group, cas_number,
    coalesce(substance_group = 'PFAS' AND organ = 'Muscle', false) AS to_liver,
    coalesce(substance_group IN ('BFRs', 'PCBs') AND unit = 'ng.g-1.ww-1', false) AS to_lipid,
    CASE WHEN fat_percentage = 0 THEN value * 'inf'::double ELSE value / (fat_percentage / 100) END
        AS per_lipid
FROM unpivot_sheet_readings AS reading
JOIN parse_sheet_headings USING (sheet_column)
JOIN contaminants USING (contaminant)
WHERE substance_group IS NOT NULL
