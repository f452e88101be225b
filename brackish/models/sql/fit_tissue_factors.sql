-- uses: identify_results
SELECT
    art,
    contaminant,
    count(difference) AS pairs,
    exp(avg(difference)) AS factor,
    exp(stddev_samp(difference)) AS spread
FROM (
    SELECT
        specimen_id, art, contaminant,
        avg(ln(value)) FILTER (organ = 'LEVER') - avg(ln(value)) FILTER (organ = 'MUSKEL')
            AS difference
    FROM identify_results
    WHERE substance_group = 'PFAS'
        AND specimen_id IS NOT NULL
        AND matvstd IS NULL
        AND value > 0
        AND isfinite(value)
        AND enhet IN ('ng.g-1.vv-1', 'ug.kg-1.vv-1')
    GROUP BY ALL
)
GROUP BY ALL
HAVING pairs >= 3
