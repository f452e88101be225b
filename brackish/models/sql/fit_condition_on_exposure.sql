-- uses: express_on_weight_bases, specimen_biology
WITH points AS (
    SELECT
        species_en, organ, contaminant, station_name, year, specimen_id,
        avg(log2(ng_g_wet)) AS x,
        ln(any_value(condition_factor)) AS y
    FROM express_on_weight_bases
    JOIN specimen_biology USING (specimen_id)
    WHERE ng_g_wet > 0 AND isfinite(ng_g_wet) AND condition_factor IS NOT NULL
        AND station_name IS NOT NULL AND organ IS NOT NULL
    GROUP BY ALL
),
centred AS (
    SELECT *, x - avg(x) OVER catch AS dx, y - avg(y) OVER catch AS dy
    FROM points
    WINDOW catch AS (PARTITION BY species_en, organ, contaminant, station_name, year)
),
sloped AS (
    SELECT *, sum(dx * dy) OVER exposure / sum(dx * dx) OVER exposure AS slope
    FROM centred
    WINDOW exposure AS (PARTITION BY species_en, organ, contaminant)
),
fitted AS (
    SELECT
        species_en, organ, contaminant,
        count(*) AS points,
        count(DISTINCT (station_name, year)) AS station_years,
        points - station_years - 1 AS freedom,
        CASE WHEN freedom >= 1 AND sum(dx * dx) >= 1e-9 THEN any_value(slope) END AS estimate,
        sum((dy - slope * dx) ^ 2) / (greatest(freedom, 1) * sum(dx * dx)) AS variance
    FROM sloped
    GROUP BY species_en, organ, contaminant
)
SELECT
    species_en, organ, contaminant, points, station_years,
    exp(estimate) AS per_doubling,
    exp(estimate - 2 * sqrt(variance)) AS lower,
    exp(estimate + 2 * sqrt(variance)) AS upper
FROM fitted
