-- The published results with every column that a layout can ask for.
-- uses: identified_observations, species_factors, sample_fractions, station_coordinates
SELECT *
FROM (
    SELECT
        result.* REPLACE (
            CASE WHEN substance_group = 'PFAS' AND organ = 'Muscle' THEN value * tc ELSE value END
                AS value,
            CASE WHEN substance_group = 'PFAS' AND organ = 'Muscle' THEN 'Liver' ELSE organ END
                AS organ
        ),
        tc,
        fat_percentage,
        dry_weight_percentage,
        latitude,
        longitude
    FROM identified_observations AS result
    LEFT JOIN species_factors USING (contaminant, species_en)
    LEFT JOIN sample_fractions AS fraction
        ON fraction.sample_id IS NOT DISTINCT FROM result.sample_id
    LEFT JOIN station_coordinates AS station
        ON station.station_name IS NOT DISTINCT FROM result.provplatsnamn
    WHERE substance_group != 'Biological'
)
WHERE NOT isnan(value)
