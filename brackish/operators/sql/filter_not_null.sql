SELECT feature_id, ntlkemiparameterid AS contaminant_code, matvardetal AS value
FROM observations
WHERE ntlkemiparameterid IS NOT NULL AND NOT isnan(matvardetal)
