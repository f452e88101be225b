-- The PFAS results in muscle, with the number of factors that the factor table has for them.
-- uses: identified_observations, species_factors
SELECT
    contaminant,
    species_en,
    count(*) AS results,
    count(DISTINCT sample_id) AS samples,
    (
        SELECT count(*)
        FROM species_factors AS factor
        WHERE factor.contaminant = result.contaminant AND factor.species_en = result.species_en
    ) AS stored_factors
FROM identified_observations AS result
WHERE substance_group = 'PFAS' AND organ = 'Muscle'
GROUP BY contaminant, species_en
