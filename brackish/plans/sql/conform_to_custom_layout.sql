-- uses: converted_observations
SELECT
    NULL::varchar AS basin, station_name, specimen_id, year::bigint AS year, month::int AS month,
    art, kon, organ, NULL::double AS liver_weight, contaminant, value, tc, unit, enhet, matvstd,
    analysinstrument, analysmetod
FROM converted_observations
