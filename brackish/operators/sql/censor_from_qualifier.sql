-- uses: translated_observations
SELECT feature_id, matvstd, loq_lod, is_censored FROM translated_observations
