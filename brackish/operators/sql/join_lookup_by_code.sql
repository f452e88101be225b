SELECT unik_parameterkod AS contaminant_code, feature_id, contaminant, substance_group, cas_number
FROM observations
JOIN contaminants ON unik_parameterkod = ntlkemiparameterid
