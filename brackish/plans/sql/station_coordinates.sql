-- uses: scan_filtered_observations, projected_positions
SELECT provplatsnamn AS station_name, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM (SELECT DISTINCT provplatsnamn, e, n FROM scan_filtered_observations)
JOIN projected_positions USING (e, n)
GROUP BY provplatsnamn
