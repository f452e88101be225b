-- uses: identify_results
SELECT sample_id, contaminant, count(*) AS readings, avg(value) AS value
FROM identify_results
WHERE contaminant_code IN ('CH12/68', 'CH12/224')
GROUP BY ALL
