-- The newest form of each feature on each side, the store and the downloads, with NaN as null.
-- uses: scan_paged_features
SELECT * REPLACE (
    nullif(e, 'nan'::double) AS e,
    nullif(n, 'nan'::double) AS n,
    nullif(matvardetal, 'nan'::double) AS matvardetal,
    nullif(matosakerhet, 'nan'::double) AS matosakerhet
)
FROM (
    SELECT 'stored' AS side, * EXCLUDE (reported_at)
    FROM observations
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY reported_at DESC) = 1
    UNION ALL
    SELECT 'downloaded', * EXCLUDE (download_id, page_id, fetched_at, feature_no)
    FROM scan_paged_features
    WHERE feature_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feature_id ORDER BY fetched_at DESC, page_id DESC, feature_no DESC
    ) = 1
)
