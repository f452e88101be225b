-- uses: converted_observations
SELECT
    specimen_id, sample_id, year, month, day, date, season, station_name, station_code, latitude,
    longitude, laboratory, species, species_en, 'Fish' AS class, sex, organ, number_individuals,
    contaminant, contaminant_code, substance_group, cas_number, value, unit, uncertainty, loq_lod,
    is_censored, fat_percentage, dry_weight_percentage
FROM converted_observations
