-- uses: translated_observations, species_factors
SELECT *
FROM (
    SELECT
        feature_id,
        reported_at,
        ntlkemiparameterid,
        CASE
            WHEN date IS NULL THEN 'bad_date'
            WHEN NOT in_scope THEN 'out_of_scope'
            WHEN NOT is_regional THEN 'excluded_purpose'
            WHEN unik_parameterkod IS NULL THEN 'unknown_code'
            WHEN value IS NULL OR isnan(value) THEN 'no_value'
            WHEN substance_group = 'Biological' THEN 'biological'
            WHEN substance_group = 'PFAS' AND organ = 'Muscle' AND NOT EXISTS (
                FROM species_factors AS factor
                WHERE factor.contaminant = entry.contaminant
                    AND factor.species_en = observation.species_en
                    AND NOT isnan(tc * value)
            ) THEN 'no_factor'
        END AS reason
    FROM translated_observations AS observation
    LEFT JOIN contaminants AS entry ON unik_parameterkod = ntlkemiparameterid
)
WHERE reason IS NOT NULL
