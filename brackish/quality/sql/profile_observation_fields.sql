-- uses: dated_observations
WITH yearly AS (
    SELECT year(sampling_date)::int AS year, * EXCLUDE (feature_id, reported_at, sampling_date)
    FROM dated_observations
),
texts AS (SELECT * EXCLUDE (e, n, antal, matvardetal, matosakerhet) FROM yearly),
numbers AS (SELECT year, e, n, antal::double AS antal, matvardetal, matosakerhet FROM yearly),
cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (year))))
    UNION ALL BY NAME
    FROM numbers UNPIVOT INCLUDE NULLS (number FOR field IN (COLUMNS(* EXCLUDE (year))))
)
SELECT
    year,
    field,
    count(*) AS results,
    count(*) FILTER (text IS NULL AND (number IS NULL OR isnan(number))) AS missing,
    count(*) FILTER (trim(text, ' ') = '') AS blank,
    count(*) FILTER (number < 0) AS negative,
    count(DISTINCT text) + count(DISTINCT number) FILTER (NOT isnan(number)) AS distinct_values
FROM cells
GROUP BY year, field
