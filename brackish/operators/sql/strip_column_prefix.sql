-- uses: flatten_feature_pages
SELECT * RENAME (feature_id AS id) FROM flatten_feature_pages
