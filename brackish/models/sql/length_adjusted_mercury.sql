-- uses: express_on_weight_bases, specimen_biology
SELECT
    *,
    CASE
        WHEN count(DISTINCT length_cm) OVER species > 1
        THEN regr_slope(ln(measured), ln(length_cm)) OVER species
    END AS slope,
    measured * (20 / length_cm) ^ slope AS adjusted
FROM (
    SELECT species_en, specimen_id, length_cm, exp(avg(ln(ng_g_wet))) AS measured
    FROM express_on_weight_bases
    JOIN specimen_biology USING (specimen_id)
    WHERE contaminant = 'Hg' AND organ = 'Muscle' AND NOT is_censored AND ng_g_wet > 0
        AND length_cm IS NOT NULL
    GROUP BY ALL
)
WINDOW species AS (PARTITION BY species_en)
