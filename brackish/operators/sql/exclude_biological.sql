-- uses: identify_results
SELECT feature_id, contaminant, substance_group, value
FROM identify_results
WHERE substance_group != 'Biological'
