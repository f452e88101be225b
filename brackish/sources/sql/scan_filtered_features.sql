-- uses: scan_paged_features
SELECT *
FROM scan_paged_features
WHERE art IN ('Abborre', 'Tanglake')
    AND provplatsmiljo = 'HAV-BRACKV'
    AND media = 'Biota'
    AND try_cast(regexp_extract(provtagningsdatum, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS date)
        BETWEEN DATE '2014-01-01' AND DATE '2023-12-31'
