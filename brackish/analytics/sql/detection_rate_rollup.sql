-- uses: harmonise_observations
SELECT
    CASE grouping(substance_group, contaminant, year)
        WHEN 0 THEN 'year' WHEN 1 THEN 'contaminant' WHEN 3 THEN 'group' ELSE 'all'
    END AS level,
    substance_group,
    contaminant,
    year,
    count(*) AS results,
    count(*) FILTER (NOT is_censored) AS quantified,
    count(DISTINCT station_name) AS stations,
    quantified / results AS detection_rate
FROM harmonise_observations
GROUP BY ROLLUP (substance_group, contaminant, year)
HAVING results > 0
