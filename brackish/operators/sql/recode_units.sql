-- uses: translated_observations
SELECT feature_id, enhet, unit FROM translated_observations
