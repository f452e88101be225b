-- uses: translated_observations
SELECT feature_id, station_name FROM translated_observations
