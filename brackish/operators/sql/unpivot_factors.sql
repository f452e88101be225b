-- uses: identified_observations, species_factors
SELECT contaminant, species_en, tc, coalesce(results, 0) AS results
FROM species_factors
LEFT JOIN (
    SELECT contaminant, species_en, count(*) AS results
    FROM identified_observations
    WHERE substance_group = 'PFAS' AND organ = 'Muscle'
    GROUP BY ALL
) USING (contaminant, species_en)
