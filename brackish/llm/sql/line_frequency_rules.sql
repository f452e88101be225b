-- uses: text_measures
WITH lines AS (
    SELECT
        doc_id,
        source,
        md5(text) AS digest,
        regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT *, unnest(split(text, chr(10))) AS line FROM documents)
    WHERE len(words) > 0
),
boilerplate AS (
    SELECT doc_id, len(words) AS size
    FROM lines
    QUALIFY count(DISTINCT digest) OVER (PARTITION BY source, normalised)
        > greatest(5, least(36, 0.005 * count(DISTINCT digest) OVER (PARTITION BY source)))
),
removed AS (SELECT doc_id, count(*) AS lines, sum(size)::bigint AS words FROM boilerplate GROUP BY doc_id)
SELECT
    text_measures.*,
    NOT base_failed
        AND n_words - coalesce(words, 0) >= 10
        AND 4 * (n_words - coalesce(words, 0)) >= n_words AS kept,
    coalesce(removed.lines, 0) AS n_removed_lines,
    coalesce(words, 0) AS n_removed_words
FROM text_measures
LEFT JOIN removed USING (doc_id)
