-- uses: identify_results
SELECT
    sample_id,
    avg(value) FILTER (contaminant_code = 'CH12/68') AS fat_percentage,
    avg(value) FILTER (contaminant_code = 'CH12/224') AS dry_weight_percentage
FROM identify_results
WHERE contaminant_code IN ('CH12/68', 'CH12/224')
GROUP BY sample_id
