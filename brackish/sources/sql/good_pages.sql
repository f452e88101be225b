-- The pages that can be trusted, each with the list of its features.
SELECT * EXCLUDE (body, parsed), coalesce(json_extract(parsed, '$.features[*]'), []) AS features
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM feature_pages)
WHERE http_status = 200 AND json_type(parsed) = 'OBJECT'
