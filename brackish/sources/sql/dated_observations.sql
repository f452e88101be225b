-- The observations with their sampling date.
SELECT
    *,
    CASE
        WHEN regexp_matches(provtagningsdatum, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND provtagningsdatum NOT LIKE '0000%'
        THEN try_cast(left(provtagningsdatum, 10) AS date)
    END AS sampling_date
FROM observations
