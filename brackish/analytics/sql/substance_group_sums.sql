-- uses: comparable_measurements
SELECT
    sample_id, organ, substance_group, unit,
    count(*) AS substances,
    count(*) FILTER (is_quantified) AS quantified,
    sum(lower_mean) AS lower_sum,
    sum(upper_mean) AS upper_sum
FROM (
    SELECT
        sample_id, organ, substance_group, unit, contaminant,
        NOT bool_and(is_censored) AS is_quantified,
        avg(CASE WHEN is_censored THEN 0 ELSE value END) AS lower_mean,
        avg(value) AS upper_mean
    FROM comparable_measurements
    WHERE substance_group IN ('PCBs', 'BFRs', 'PFAS') AND sample_id IS NOT NULL AND value >= 0
    GROUP BY ALL
)
GROUP BY ALL
