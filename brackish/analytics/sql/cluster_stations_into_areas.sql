-- uses: scan_filtered_observations
WITH RECURSIVE places AS (
    SELECT name, avg(e) AS e, avg(n) AS n
    FROM (SELECT DISTINCT provplatsnamn AS name, e, n FROM scan_filtered_observations)
    WHERE name IS NOT NULL AND isfinite(e) AND isfinite(n)
    GROUP BY name
),
neighbours AS (
    SELECT a.name, b.name AS neighbour
    FROM places AS a
    JOIN places AS b ON sqrt((a.e - b.e) ^ 2 + (a.n - b.n) ^ 2) <= 500
),
reached (station_name, name) AS (
    SELECT name, name FROM places
    UNION
    SELECT station_name, neighbour FROM reached JOIN neighbours USING (name)
)
SELECT station_name, min(name) AS area_name, count(*) AS stations
FROM reached
GROUP BY station_name
