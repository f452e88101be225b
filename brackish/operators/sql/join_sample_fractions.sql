-- uses: sample_fractions
SELECT feature_id, result.sample_id, contaminant, value, fat_percentage, dry_weight_percentage
FROM identify_results AS result
LEFT JOIN sample_fractions AS fraction ON fraction.sample_id IS NOT DISTINCT FROM result.sample_id
WHERE substance_group != 'Biological'
