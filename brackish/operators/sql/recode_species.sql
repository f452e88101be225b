-- uses: translated_observations
SELECT feature_id, art, species, species_en FROM translated_observations
