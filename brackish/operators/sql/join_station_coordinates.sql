-- uses: identify_results, station_coordinates
SELECT feature_id, result.station_name, latitude, longitude
FROM identify_results AS result
LEFT JOIN station_coordinates AS station
    ON station.station_name IS NOT DISTINCT FROM result.station_name
