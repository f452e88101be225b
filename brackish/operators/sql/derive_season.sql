-- uses: translated_observations
SELECT
    feature_id,
    date,
    season,
    CASE WHEN date IS NOT NULL THEN coalesce(season, 'Spring') END AS season_without_gap
FROM translated_observations
