-- uses: translated_observations
SELECT feature_id, date, year, month, day, season FROM translated_observations
