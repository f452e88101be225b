-- Each distinct position of the observations in degrees, by the Krüger series to the fourth order.
WITH plane AS (
    SELECT DISTINCT
        e,
        n,
        1 / (2 * 298.257222101::double - 1) AS m,
        0.9996 * 6378137 / (1 + m) * (1 + m ^ 2 / 4 + m ^ 4 / 64) AS radius,
        n / radius AS x,
        (e - 500000) / radius AS y
    FROM observations
    WHERE isfinite(e) AND isfinite(n)
),
sphere AS (
    SELECT
        *,
        [
            m / 2 - 2 * m ^ 2 / 3 + 37 * m ^ 3 / 96 - m ^ 4 / 360,
            m ^ 2 / 48 + m ^ 3 / 15 - 437 * m ^ 4 / 1440,
            17 * m ^ 3 / 480 - 37 * m ^ 4 / 840,
            4397 * m ^ 4 / 161280
        ] AS b,
        x - list_sum([b[j] * sin(2 * j * x) * cosh(2 * j * y) FOR j IN range(1, 5)]) AS north,
        y - list_sum([b[j] * cos(2 * j * x) * sinh(2 * j * y) FOR j IN range(1, 5)]) AS east
    FROM plane
)
SELECT
    e,
    n,
    degrees(c + sin(c) * cos(c) * (
        k + k ^ 2 + k ^ 3 + k ^ 4
        - (7 * k ^ 2 + 17 * k ^ 3 + 30 * k ^ 4) / 6 * sin(c) ^ 2
        + (224 * k ^ 3 + 889 * k ^ 4) / 120 * sin(c) ^ 4
        - 4279 * k ^ 4 / 1260 * sin(c) ^ 6
    )) AS latitude,
    15 + degrees(atan2(sinh(east), cos(north))) AS longitude
FROM (SELECT *, asin(sin(north) / cosh(east)) AS c, 4 * m / (1 + m) ^ 2 AS k FROM sphere)
