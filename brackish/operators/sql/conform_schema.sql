-- uses: identify_results, harmonise_observations
SELECT * FROM harmonise_observations WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (feature_id, provplatstyp, art, kon, enhet, matvstd, analysinstrument, analysmetod)
FROM identify_results
