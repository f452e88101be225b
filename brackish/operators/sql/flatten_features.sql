-- uses: flatten_feature_pages
SELECT download_id, start_index, feature.* EXCLUDE (page_id)
FROM flatten_feature_pages AS feature
JOIN feature_pages USING (page_id)
