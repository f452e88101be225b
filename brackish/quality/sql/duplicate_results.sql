SELECT
    rapportkodlabb AS sample_id,
    ntlkemiparameterid AS contaminant_code,
    count(*) AS results,
    count(DISTINCT feature_id) AS features,
    count(DISTINCT (feature_id, reported_at)) AS versions,
    CASE WHEN features > 1 THEN 'replicated' WHEN versions > 1 THEN 'corrected' ELSE 'copied' END
        AS kind,
    min(matvardetal) FILTER (NOT isnan(matvardetal)) AS lowest,
    max(matvardetal) FILTER (NOT isnan(matvardetal)) AS highest
FROM observations
WHERE rapportkodlabb IS NOT NULL AND ntlkemiparameterid IS NOT NULL
GROUP BY rapportkodlabb, ntlkemiparameterid
HAVING results > 1
