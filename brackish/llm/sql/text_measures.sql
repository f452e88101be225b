-- What can be told from each document's text alone.
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT
        doc_id,
        place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
            AS five
    FROM numbered
),
repeated AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT covered) AS repeats FROM repeated GROUP BY doc_id) USING (doc_id)
