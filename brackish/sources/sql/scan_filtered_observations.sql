-- uses: dated_observations
SELECT * EXCLUDE (sampling_date)
FROM dated_observations
WHERE art IN ('Abborre', 'Tanglake')
    AND provplatsmiljo = 'HAV-BRACKV'
    AND media = 'Biota'
    AND sampling_date BETWEEN DATE '2014-01-01' AND DATE '2023-12-31'
