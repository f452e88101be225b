-- uses: translated_observations
SELECT
    feature_id, specimen_id, sample_id, date, year, provplatsnamn AS station_name, station_code,
    provplatstyp, art, kon, source_organ AS organ, number_individuals, contaminant_code, value,
    enhet, matvstd, uncertainty, analysinstrument, analysmetod
FROM translated_observations
