-- uses: good_pages
WITH features AS (
    SELECT
        page_id,
        unnest(features) -> 'properties' AS members,
        [
            'provkodoriginal', 'rapportkodlabb', 'provtagningsdatum', 'art', 'provplatsmiljo',
            'media', 'provtagningssyfte', 'provplatsnamn', 'nationellt_provplatsid', 'provplatstyp',
            'e', 'n', 'kon', 'antal', 'organ', 'ntlkemiparameterid', 'matvardetal', 'enhet',
            'matvstd', 'matosakerhet', 'analysinstrument', 'analysmetod'
        ] AS source_fields
    FROM good_pages
),
properties AS (
    SELECT *, unnest(list_distinct(source_fields || coalesce(json_keys(members), []))) AS property
    FROM features
)
SELECT
    property,
    CASE
        WHEN json_type(members, property) IS NULL THEN 'absent'
        WHEN json_type(members, property) = 'VARCHAR' THEN 'string'
        WHEN json_type(members, property) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(members, property))
    END AS json_type,
    list_contains(source_fields, property) AS expected,
    count(*) AS features,
    count(DISTINCT page_id) AS pages
FROM properties
GROUP BY ALL
