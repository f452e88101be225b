-- uses: newest_features
WITH texts AS (SELECT * EXCLUDE (e, n, antal, matvardetal, matosakerhet) FROM newest_features),
numbers AS (
    SELECT side, feature_id, e, n, antal::double AS antal, matvardetal, matosakerhet
    FROM newest_features
),
cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (side, feature_id))))
    UNION ALL BY NAME
    FROM numbers UNPIVOT INCLUDE NULLS (number FOR field IN (COLUMNS(* EXCLUDE (side, feature_id))))
)
SELECT
    feature_id,
    field,
    kept.text AS stored_text,
    fetched.text AS downloaded_text,
    kept.number AS stored_number,
    fetched.number AS downloaded_number
FROM cells AS kept
JOIN cells AS fetched USING (feature_id, field)
WHERE kept.side = 'stored'
    AND fetched.side = 'downloaded'
    AND (kept.text IS DISTINCT FROM fetched.text OR kept.number IS DISTINCT FROM fetched.number)
