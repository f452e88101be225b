-- uses: express_on_weight_bases
WITH levels AS (
    SELECT species_en, organ, sample_id, contaminant, avg(ln(ng_g_wet)) AS level
    FROM express_on_weight_bases
    WHERE NOT is_censored AND ng_g_wet > 0 AND sample_id IS NOT NULL AND organ IS NOT NULL
    GROUP BY ALL
)
SELECT
    species_en,
    organ,
    a.contaminant AS contaminant_a,
    b.contaminant AS contaminant_b,
    count(*) AS samples,
    CASE
        WHEN least(max(a.level) - min(a.level), max(b.level) - min(b.level)) >= 1e-9
        THEN corr(a.level, b.level)
    END AS correlation
FROM levels AS a
JOIN levels AS b USING (species_en, organ, sample_id)
WHERE a.contaminant < b.contaminant
GROUP BY ALL
HAVING samples >= 20
