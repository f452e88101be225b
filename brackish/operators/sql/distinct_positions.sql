SELECT DISTINCT provplatsnamn AS station_name, e, n
FROM observations
WHERE isfinite(e) AND isfinite(n)
