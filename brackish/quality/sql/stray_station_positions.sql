SELECT
    station_name,
    e,
    n,
    sqrt((e - median(e) OVER station) ^ 2 + (n - median(n) OVER station) ^ 2) AS distance_m,
    results
FROM (
    SELECT provplatsnamn AS station_name, e, n, count(*) AS results
    FROM observations
    WHERE provplatsnamn IS NOT NULL AND isfinite(e) AND isfinite(n)
    GROUP BY ALL
)
WINDOW station AS (PARTITION BY station_name)
QUALIFY distance_m > 5000
