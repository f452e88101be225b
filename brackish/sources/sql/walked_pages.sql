-- The newest good page of each offset that only full pages lead up to.
-- uses: good_pages
WITH newest AS (
    SELECT download_id, start_index, page_id, fetched_at, len(features) AS features
    FROM good_pages
    WHERE start_index >= 0 AND start_index % 1000 = 0
    QUALIFY row_number() OVER (
        PARTITION BY download_id, start_index ORDER BY fetched_at DESC, page_id DESC
    ) = 1
)
SELECT *
FROM newest AS page
WHERE start_index = 1000 * (
    SELECT count(*)
    FROM newest AS earlier
    WHERE earlier.download_id = page.download_id
        AND earlier.start_index < page.start_index
        AND earlier.features >= 1000
)
