-- uses: identified_observations, species_factors
SELECT feature_id, contaminant, substance_group, species_en, organ, value, tc
FROM identified_observations
LEFT JOIN species_factors USING (contaminant, species_en)
