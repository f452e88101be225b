-- uses: translated_observations
SELECT feature_id, kon, sex FROM translated_observations
