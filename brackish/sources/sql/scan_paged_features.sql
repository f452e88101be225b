-- uses: flatten_feature_pages, audit_downloads
SELECT page.download_id, page_id, page.fetched_at, feature.* EXCLUDE (page_id)
FROM flatten_feature_pages AS feature
JOIN walked_pages AS page USING (page_id)
WHERE page.download_id IN (SELECT download_id FROM audit_downloads WHERE status = 'complete')
