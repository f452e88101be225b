-- uses: map_source_columns
SELECT
    feature_id, specimen_id, sample_id, station_name, station_code, number_individuals,
    contaminant_code, value, uncertainty
FROM map_source_columns
