-- The translated observations that are in scope and regional, and have a value and a substance.
-- uses: translated_observations
SELECT observation.*, entry.contaminant, entry.substance_group, entry.cas_number
FROM translated_observations AS observation
JOIN contaminants AS entry ON entry.unik_parameterkod = observation.contaminant_code
WHERE in_scope AND is_regional AND NOT isnan(value) AND entry.contaminant IS NOT NULL
