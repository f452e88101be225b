-- uses: join_factor_by_species
SELECT * REPLACE (
    CASE WHEN substance_group = 'PFAS' AND organ = 'Muscle' THEN value * tc ELSE value END AS value,
    CASE WHEN substance_group = 'PFAS' AND organ = 'Muscle' THEN 'Liver' ELSE organ END AS organ
)
FROM join_factor_by_species
