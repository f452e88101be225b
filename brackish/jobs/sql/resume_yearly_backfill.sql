-- uses: harmonise_observations
SELECT CASE WHEN year <= 2018 THEN 1 ELSE 2 END AS run_no, * FROM harmonise_observations
