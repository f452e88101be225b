-- uses: dated_observations
SELECT
    rapportkodlabb AS sample_id,
    count(DISTINCT provkodoriginal) AS specimens,
    count(DISTINCT provplatsnamn) AS stations,
    count(DISTINCT sampling_date) AS dates,
    count(DISTINCT art) AS species,
    count(DISTINCT organ) AS organs,
    count(*) AS results
FROM dated_observations
WHERE rapportkodlabb IS NOT NULL
GROUP BY rapportkodlabb
HAVING greatest(specimens, stations, dates, species, organs) > 1
