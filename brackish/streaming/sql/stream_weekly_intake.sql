-- uses: translated_observations
SELECT
    date_trunc('week', reported_at)::date AS week_start,
    substance_group,
    count(*) AS results,
    count(*) FILTER (is_censored) AS censored,
    count(*) FILTER (value IS NULL OR isnan(value)) AS no_value,
    count(*) FILTER (reported_at::date - sampling_date > 365) AS overdue
FROM translated_observations
LEFT JOIN contaminants ON unik_parameterkod = ntlkemiparameterid
GROUP BY ALL
