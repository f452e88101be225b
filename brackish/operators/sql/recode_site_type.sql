-- uses: translated_observations
SELECT feature_id, provplatstyp, laboratory FROM translated_observations
