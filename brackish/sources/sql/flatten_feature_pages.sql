-- uses: good_pages
WITH numbered AS (
    SELECT page_id, generate_subscripts(features, 1) - 1 AS feature_no, unnest(features) AS feature
    FROM good_pages
)
SELECT
    page_id,
    feature_no::int AS feature_no,
    feature ->> 'id' AS feature_id,
    p ->> 'provkodoriginal' AS provkodoriginal,
    p ->> 'rapportkodlabb' AS rapportkodlabb,
    p ->> 'provtagningsdatum' AS provtagningsdatum,
    p ->> 'art' AS art,
    p ->> 'provplatsmiljo' AS provplatsmiljo,
    p ->> 'media' AS media,
    p ->> 'provtagningssyfte' AS provtagningssyfte,
    p ->> 'provplatsnamn' AS provplatsnamn,
    p ->> 'nationellt_provplatsid' AS nationellt_provplatsid,
    p ->> 'provplatstyp' AS provplatstyp,
    -- As JSON text, only a number can be cast to one: a string keeps its quotes.
    try_cast((p -> 'e')::varchar AS double) AS e,
    try_cast((p -> 'n')::varchar AS double) AS n,
    p ->> 'kon' AS kon,
    CASE WHEN json_type(p -> 'antal') LIKE '%BIGINT' THEN try_cast(p ->> 'antal' AS int) END
        AS antal,
    p ->> 'organ' AS organ,
    p ->> 'ntlkemiparameterid' AS ntlkemiparameterid,
    try_cast((p -> 'matvardetal')::varchar AS double) AS matvardetal,
    p ->> 'enhet' AS enhet,
    p ->> 'matvstd' AS matvstd,
    try_cast((p -> 'matosakerhet')::varchar AS double) AS matosakerhet,
    p ->> 'analysinstrument' AS analysinstrument,
    p ->> 'analysmetod' AS analysmetod
FROM (SELECT *, feature -> 'properties' AS p FROM numbered)
