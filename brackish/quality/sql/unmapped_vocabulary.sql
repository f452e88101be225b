WITH rules (field, codes) AS (
    VALUES
        ('art', ['Abborre', 'Tanglake']),
        ('kon', ['M', 'F', 'X', 'H', 'I', 'U']),
        ('organ', ['LEVER', 'MUSKEL']),
        ('provplatstyp', [
            'PaverkadMiljo', 'Ej_bedomd_okand', 'Bakgrund', 'Punktkalla', 'LokalBakgrund',
            'Industrihamn'
        ]),
        ('enhet', [
            'ug.g-1.tv-1', 'mg.kg-1.tv-1', 'ng.g-1.tv-1', 'ng.g-1.vv-1', 'ug.kg-1.vv-1',
            'mg.kg-1.vv-1', 'pg.g-1.vv-1', 'mg.kg-1.lv-1', 'ug.g-1.lv-1', 'ng.g-1.lv-1',
            'pg.g-1.lv-1'
        ]),
        ('matvstd', ['q', 'b', 'Ja'])
),
known AS (
    SELECT field, unnest(codes) AS source_value FROM rules
    UNION ALL
    SELECT 'ntlkemiparameterid', unik_parameterkod FROM contaminants
),
unknown AS (
    SELECT
        field,
        source_value,
        count(*) AS results,
        min(reported_at) AS first_reported,
        max(reported_at) AS last_reported
    FROM (
        UNPIVOT observations
        ON art, kon, organ, provplatstyp, enhet, matvstd, ntlkemiparameterid
        INTO NAME field VALUE source_value
    )
    ANTI JOIN known USING (field, source_value)
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT min(known.source_value)
        FROM known
        WHERE known.field = unknown.field
            AND lower(trim(known.source_value, ' ')) = lower(trim(unknown.source_value, ' '))
    ) AS suggestion
FROM unknown
