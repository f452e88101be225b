-- uses: flatten_feature_pages
SELECT
    feature_id,
    count(*) OVER same_id AS sightings,
    min(fetched_at) OVER same_id AS first_fetched,
    max(fetched_at) OVER same_id AS last_fetched,
    feature.* EXCLUDE (page_id, feature_no, feature_id)
FROM flatten_feature_pages AS feature
JOIN feature_pages USING (page_id)
WHERE feature_id IS NOT NULL
WINDOW same_id AS (PARTITION BY feature_id)
QUALIFY row_number() OVER (same_id ORDER BY fetched_at DESC, page_id DESC, feature_no DESC) = 1
