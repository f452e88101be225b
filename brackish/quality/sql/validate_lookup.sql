SELECT
    unik_parameterkod AS contaminant_code,
    (SELECT count(*) FROM observations WHERE ntlkemiparameterid = unik_parameterkod) AS results,
    count(*) OVER (PARTITION BY contaminant) > 1 AS name_repeated,
    contaminant = 'Hg' OR (
        contaminant = upper(contaminant)
        AND NOT regexp_matches(contaminant, '[ *-]|^HG$|^P(CB|BDE)[0-9]')
    ) AS sheet_can_match,
    CASE
        WHEN coalesce(cas_number, '') IN ('', '-') THEN 'missing'
        WHEN NOT regexp_full_match(cas_number, '[0-9]{2,7}-[0-9]{2}-[0-9]') THEN 'free_text'
        WHEN list_sum([digits[w + 1] * w FOR w IN range(1, len(digits))]) % 10 = digits[1]
            THEN 'valid'
        ELSE 'bad_check_digit'
    END AS cas_status
FROM (
    SELECT *, list_reverse(regexp_extract_all(cas_number, '[0-9]'))::int[] AS digits
    FROM contaminants
)
