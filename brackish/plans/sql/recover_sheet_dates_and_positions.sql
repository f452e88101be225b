-- Within this narrow zone, the series to the third order are exact to the millimetre.
WITH plane AS (
    SELECT
        row_id,
        CASE WHEN fangstdatum BETWEEN 61 AND 2958465 THEN floor(fangstdatum)::int END AS days,
        1 / (2 * 298.257222101::double - 1) AS m,
        6378137 / (1 + m) * (1 + m ^ 2 / 4 + m ^ 4 / 64) AS radius,
        CASE WHEN isfinite(sweref_n) THEN sweref_n / radius END AS x,
        CASE WHEN isfinite(sweref_e) THEN (sweref_e - 150000) / radius END AS y,
        m / 2 - 2 * m ^ 2 / 3 + 37 * m ^ 3 / 96 AS b1,
        m ^ 2 / 48 + m ^ 3 / 15 AS b2
    FROM fish_sheet
),
sphere AS (
    SELECT
        *,
        x - b1 * sin(2 * x) * cosh(2 * y) - b2 * sin(4 * x) * cosh(4 * y) AS north,
        y - b1 * cos(2 * x) * sinh(2 * y) - b2 * cos(4 * x) * sinh(4 * y) AS east,
        asin(sin(north) / cosh(east)) AS c
    FROM plane
)
SELECT
    row_id,
    DATE '1899-12-30' + days AS date,
    degrees(
        c
        + (2 * m - 2 * m ^ 2 / 3 - 2 * m ^ 3) * sin(2 * c)
        + (7 * m ^ 2 / 3 - 8 * m ^ 3 / 5) * sin(4 * c)
        + 56 * m ^ 3 / 15 * sin(6 * c)
    ) AS latitude,
    18 + degrees(atan2(sinh(east), cos(north))) AS longitude
FROM sphere
