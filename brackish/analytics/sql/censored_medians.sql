-- uses: comparable_measurements
WITH tally AS (
    SELECT
        (contaminant, species_en, organ, unit, year) AS series,
        contaminant, species_en, organ, unit, year, value,
        count(*) AS results,
        count(*) FILTER (NOT is_censored) AS quantified
    FROM comparable_measurements
    WHERE value > 0
    GROUP BY ALL
),
factors AS (
    SELECT *, 1 - quantified / sum(results) OVER (PARTITION BY series ORDER BY value) AS factor
    FROM tally
),
distribution AS (
    SELECT
        *,
        coalesce(product(factor) OVER (
            PARTITION BY series ORDER BY value ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ), 1) AS at_value,
        product(factor) OVER (PARTITION BY series) AS at_zero
    FROM factors
)
SELECT
    contaminant, species_en, organ, unit, year,
    sum(results)::bigint AS results,
    sum(results - quantified)::bigint AS censored,
    min(value) FILTER (quantified > 0 AND at_value >= 0.5 - 1e-9 AND at_zero < 0.5 - 1e-9) AS median
FROM distribution
GROUP BY ALL
