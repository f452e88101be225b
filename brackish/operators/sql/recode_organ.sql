-- uses: translated_observations
SELECT feature_id, organ FROM translated_observations
