-- uses: translated_observations
SELECT feature_id, value, unit, loq_lod, is_censored FROM translated_observations
