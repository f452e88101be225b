-- uses: identified_observations
SELECT
    feature_id, specimen_id, sample_id, date, year, provplatsnamn AS station_name, station_code,
    provplatstyp, art, kon, source_organ AS organ, number_individuals, contaminant,
    contaminant_code, substance_group, cas_number, value, enhet, matvstd, uncertainty,
    analysinstrument, analysmetod
FROM identified_observations
