-- uses: harmonise_observations
WITH scaled AS (
    SELECT
        *,
        CASE WHEN unit LIKE 'ug%' THEN value * 1000 WHEN unit LIKE 'pg%' THEN value / 1000
            ELSE value END AS ng_g,
        CASE WHEN sample_id IS NOT NULL AND fat_percentage > 0 AND fat_percentage <= 100
            THEN fat_percentage / 100 END AS fat,
        CASE WHEN sample_id IS NOT NULL AND dry_weight_percentage > 0
            AND dry_weight_percentage <= 100 THEN dry_weight_percentage / 100 END AS dry
    FROM harmonise_observations
    WHERE unit IS NOT NULL AND isfinite(value)
)
SELECT
    specimen_id, sample_id, station_name, year, species_en, organ, contaminant, substance_group,
    is_censored,
    CASE WHEN unit LIKE '%ww%' THEN ng_g WHEN unit LIKE '%lw%' THEN ng_g * fat ELSE ng_g * dry END
        AS ng_g_wet,
    CASE WHEN unit LIKE '%lw%' THEN ng_g ELSE ng_g_wet / fat END AS ng_g_lipid,
    CASE WHEN unit LIKE '%dw%' THEN ng_g ELSE ng_g_wet / dry END AS ng_g_dry
FROM scaled
