-- The harmonised observations that have a finite value, an organ and a unit.
-- uses: harmonise_observations
SELECT *
FROM harmonise_observations
WHERE isfinite(value) AND organ IS NOT NULL AND unit IS NOT NULL
