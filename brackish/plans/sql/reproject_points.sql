-- uses: projected_positions
SELECT feature_id, e, n, latitude, longitude
FROM observations
JOIN projected_positions USING (e, n)
