-- The usable tissue factors, one row per substance and species.
SELECT contaminant, 'perch' AS species_en, perch AS tc
FROM tissue_factors
WHERE NOT isnan(perch)
UNION ALL
SELECT contaminant, 'eelpout', eelpout
FROM tissue_factors
WHERE NOT isnan(perch) AND NOT isnan(eelpout)
