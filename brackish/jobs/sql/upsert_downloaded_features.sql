-- uses: newest_features
WITH forms AS (
    SELECT feature_id, count(*) AS forms
    FROM (SELECT DISTINCT * EXCLUDE (side) FROM newest_features)
    GROUP BY feature_id
)
SELECT
    feature_id,
    CASE
        WHEN side = 'stored' THEN 'untouched'
        WHEN count(*) OVER (PARTITION BY feature_id) = 1 THEN 'inserted'
        WHEN forms = 1 THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    * EXCLUDE (feature_id, side, forms)
FROM newest_features
JOIN forms USING (feature_id)
QUALIFY side = min(side) OVER (PARTITION BY feature_id)
