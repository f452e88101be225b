-- uses: flatten_feature_pages
SELECT * FROM observations
UNION ALL BY NAME
SELECT * FROM flatten_feature_pages
