-- uses: identified_observations
SELECT DISTINCT
    result.feature_id,
    result.reported_at,
    fat.feature_id AS fat_feature_id,
    fat.reported_at AS fat_reported_at,
    sample_id,
    result.contaminant,
    result.value / (fat.value / 100) AS ng_g_lipid
FROM identified_observations AS result
JOIN identified_observations AS fat USING (sample_id)
WHERE result.substance_group IN ('PCBs', 'BFRs')
    AND result.enhet IN ('ng.g-1.vv-1', 'ug.kg-1.vv-1')
    AND fat.contaminant_code = 'CH12/68'
    AND fat.value > 0
    AND isfinite(fat.value)
    AND abs(epoch(result.reported_at) - epoch(fat.reported_at)) <= 90 * 24 * 3600
