-- uses: scan_filtered_observations
WITH stations AS (
    SELECT art, station_name, avg(e) AS e, avg(n) AS n, bool_or(is_reference) AS is_reference
    FROM (
        SELECT
            art, provplatsnamn AS station_name, e, n,
            count(*) FILTER (provplatstyp = 'Bakgrund') > 0 AS is_reference
        FROM scan_filtered_observations
        WHERE provplatsnamn IS NOT NULL AND isfinite(e) AND isfinite(n)
        GROUP BY ALL
    )
    GROUP BY ALL
),
tied AS (
    SELECT
        other.art,
        other.station_name,
        background.station_name AS reference_name,
        sqrt((other.e - background.e) ^ 2 + (other.n - background.n) ^ 2) AS distance_m
    FROM stations AS other
    LEFT JOIN (FROM stations WHERE is_reference) AS background USING (art)
    WHERE NOT other.is_reference
    QUALIFY distance_m IS NULL
        OR distance_m <= 0.001 + min(distance_m) OVER (PARTITION BY other.art, other.station_name)
)
SELECT *
FROM tied
QUALIFY row_number() OVER (PARTITION BY art, station_name ORDER BY reference_name) = 1
