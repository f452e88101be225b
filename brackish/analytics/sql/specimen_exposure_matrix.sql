-- uses: express_on_weight_bases, specimen_biology
SELECT
    specimen_id, length_cm, mass_g, age_years, condition_factor,
    avg(ng_g_wet) FILTER (contaminant = 'Hg' AND organ = 'Muscle') AS hg_wet,
    avg(ng_g_wet) FILTER (contaminant = 'PFOS' AND organ = 'Liver') AS pfos_wet,
    avg(ng_g_lipid) FILTER (contaminant = 'CB28' AND organ = 'Muscle') AS cb28_lipid,
    avg(ng_g_lipid) FILTER (contaminant = 'CB180' AND organ = 'Muscle') AS cb180_lipid,
    avg(ng_g_lipid) FILTER (contaminant = 'BDE47' AND organ = 'Muscle') AS bde47_lipid,
    avg(ng_g_lipid) FILTER (contaminant = 'BDE209' AND organ = 'Muscle') AS bde209_lipid,
    avg(ng_g_lipid) FILTER (contaminant = 'HBCD' AND organ = 'Muscle') AS hbcd_lipid
FROM express_on_weight_bases
LEFT JOIN specimen_biology USING (specimen_id)
WHERE specimen_id IS NOT NULL
GROUP BY ALL
