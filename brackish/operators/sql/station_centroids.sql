-- uses: distinct_positions, projected_positions
SELECT station_name, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS positions
FROM distinct_positions
JOIN projected_positions USING (e, n)
GROUP BY station_name
