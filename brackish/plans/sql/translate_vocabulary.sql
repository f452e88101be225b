-- uses: translated_observations
SELECT feature_id, species, species_en, sex, organ, laboratory, station_name
FROM translated_observations
