-- uses: sheet_samples, unpivot_measurements
WITH ranges (first_heading, last_heading) AS (
    VALUES
        ('PCB28 µg/kg vv muskel', 'PBDE209 µg/kg vv muskel'),
        ('PCB 28 ng/g lipid muskel', 'PCB180 ng/g lipid muskel'),
        ('PBDE 47* ng/g lipid muskel', 'PBDE-209* ng/g lipid muskel'),
        ('HBCD* ng/g lipid muskel', 'HBCD* ng/g lipid muskel'),
        ('HBCD µg/kg vv muskel', 'HBCD µg/kg vv muskel'),
        ('PFOS (MB) µg/kg vv muskel', 'Kvicksilver (MB) µg/kg vv muskel')
),
places AS (SELECT heading, min(col_no) AS place FROM sheet_headers GROUP BY heading),
analytes AS (
    SELECT unnest(generate_series(least(low.place, high.place), greatest(low.place, high.place)))
        AS col_no
    FROM ranges
    JOIN places AS low ON low.heading = first_heading
    JOIN places AS high ON high.heading = last_heading
    EXCEPT
    SELECT place
    FROM places
    WHERE heading IN ('SummaPCB7 µg/kg vv muskel', 'SummaPCB6_lipidnorm (MB) muskel')
),
cells AS (SELECT * FROM unpivot_measurements JOIN sheet_samples USING (row_id) WHERE is_chosen)
SELECT
    sheet_column,
    heading,
    count(reading) AS readings,
    count(*) FILTER (reading >= 0) AS non_negative,
    non_negative > 0 AS kept
FROM sheet_headers
JOIN analytes USING (col_no)
LEFT JOIN cells USING (sheet_column)
GROUP BY sheet_column, heading
