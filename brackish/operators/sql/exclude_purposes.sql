-- uses: translated_observations
SELECT feature_id, provtagningssyfte FROM translated_observations WHERE is_regional
