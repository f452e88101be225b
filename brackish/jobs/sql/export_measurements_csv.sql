-- Empty text is all that a CSV export loses.
-- uses: harmonise_observations
SELECT * REPLACE (
    nullif(specimen_id, '') AS specimen_id,
    nullif(sample_id, '') AS sample_id,
    nullif(station_name, '') AS station_name,
    nullif(station_code, '') AS station_code,
    nullif(organ, '') AS organ,
    nullif(contaminant, '') AS contaminant,
    nullif(contaminant_code, '') AS contaminant_code,
    nullif(substance_group, '') AS substance_group,
    nullif(cas_number, '') AS cas_number
)
FROM harmonise_observations
