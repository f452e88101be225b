WITH RECURSIVE uses AS (
    SELECT DISTINCT provplatsnamn AS name, nullif(nationellt_provplatsid, '') AS code
    FROM observations
    WHERE provplatsnamn IS NOT NULL
),
reached (station_name, name) AS (
    SELECT name, name FROM uses
    UNION
    SELECT station_name, onward.name
    FROM reached
    JOIN uses USING (name)
    JOIN uses AS onward USING (code)
)
SELECT
    station_name,
    min(name) AS canonical_name,
    count(DISTINCT name) AS names,
    count(DISTINCT code) AS codes
FROM reached
JOIN uses USING (name)
GROUP BY station_name
