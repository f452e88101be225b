-- Each heading with its parts, and its analyte at every stage of cleaning.
WITH split AS (
    SELECT
        sheet_column,
        regexp_replace(heading, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text,
        regexp_extract_all(heading, '[^\s\pZ]+') AS words,
        CASE
            WHEN len(words) > 3
                AND words[-3] IN ('mg/kg', 'µg/kg', 'ug/kg', 'ng/g', 'pg/g', 'ng/kg')
            THEN words[-3]
        END AS source_unit,
        words[-2] AS basis,
        words[-1] AS tissue
    FROM sheet_headers
)
SELECT
    * EXCLUDE (text, words),
    CASE
        WHEN source_unit IS NULL THEN text
        ELSE regexp_replace(text, '([\s\pZ]+[^\s\pZ]+){3}$', '')
    END AS analyte,
    CASE analyte WHEN 'Kvicksilver (MB)' THEN 'Hg' WHEN 'PFOS (MB)' THEN 'PFOS' ELSE analyte END
        AS aliased,
    regexp_replace(upper(regexp_replace(aliased, '[ *-]', '', 'g')), '^HG$', 'Hg') AS cleaned,
    regexp_replace(cleaned, '^P((CB|BDE)[0-9])', '\1') AS contaminant,
    CASE WHEN source_unit IN ('µg/kg', 'ng/g') THEN
        CASE basis WHEN 'lipid' THEN 'ng.g-1.lw-1' WHEN 'vv' THEN 'ng.g-1.ww-1' END
    END AS unit,
    CASE tissue WHEN 'lever' THEN 'Liver' WHEN 'muskel' THEN 'Muscle' END AS organ
FROM split
