-- uses: walked_pages
WITH walks AS (
    SELECT download_id, min(features) < 1000 AS complete, count(*) AS pages, sum(features) AS total
    FROM walked_pages
    GROUP BY ALL
),
requests AS (
    SELECT
        download_id,
        count(*) AS attempts,
        count(*) FILTER (page_id NOT IN (SELECT page_id FROM good_pages)) AS bad_attempts
    FROM feature_pages
    GROUP BY download_id
)
SELECT
    download_id,
    CASE WHEN complete THEN 'complete' ELSE 'failed' END AS status,
    CASE WHEN complete THEN NULL ELSE 1000 * coalesce(pages, 0) END::int AS resume_index,
    coalesce(pages, 0) AS pages_used,
    coalesce(total, 0)::bigint AS features,
    attempts,
    bad_attempts
FROM requests
LEFT JOIN walks USING (download_id)
