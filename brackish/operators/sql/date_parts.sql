-- uses: translated_observations
SELECT feature_id, provtagningsdatum, date, year, month, day FROM translated_observations
