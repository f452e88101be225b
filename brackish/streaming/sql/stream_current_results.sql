SELECT feature_id, count(DISTINCT reported_at) OVER same_id AS versions, * EXCLUDE (feature_id)
FROM observations
WINDOW same_id AS (PARTITION BY feature_id)
QUALIFY row_number() OVER (same_id ORDER BY reported_at DESC) = 1
