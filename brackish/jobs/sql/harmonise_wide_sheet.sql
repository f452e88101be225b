-- uses: converted_readings
SELECT
    specimen_id, NULL::varchar AS sample_id, year, NULL::varchar AS month, NULL::varchar AS day,
    NULL::date AS date, NULL::varchar AS season, station_name, NULL::varchar AS station_code,
    NULL::double AS latitude, NULL::double AS longitude, NULL::varchar AS laboratory,
    NULL::varchar AS species, 'Perch' AS species_en, 'Fish' AS class, NULL::varchar AS sex, organ,
    number_individuals, contaminant, contaminant_code, substance_group, cas_number, value, unit,
    NULL::double AS uncertainty, NULL::varchar AS loq_lod, is_censored, fat_percentage,
    NULL::double AS dry_weight_percentage
FROM converted_readings
