-- Every observation with all that can be derived from it alone.
-- uses: dated_observations
SELECT
    * EXCLUDE (organ),
    organ AS source_organ,
    provkodoriginal AS specimen_id,
    rapportkodlabb AS sample_id,
    nationellt_provplatsid AS station_code,
    antal AS number_individuals,
    ntlkemiparameterid AS contaminant_code,
    matvardetal AS value,
    matosakerhet AS uncertainty,
    sampling_date AS date,
    year(sampling_date)::int AS year,
    strftime(sampling_date, '%m') AS month,
    strftime(sampling_date, '%d') AS day,
    CASE
        WHEN month(sampling_date) <= 2 THEN 'Winter'
        WHEN month(sampling_date) <= 6 THEN 'Spring'
        WHEN month(sampling_date) >= 8 OR day(sampling_date) >= 16 THEN 'Autumn'
        WHEN day(sampling_date) >= 10 THEN 'Spring'
    END AS season,
    CASE art
        WHEN 'Abborre' THEN 'Perca fluviatilis'
        WHEN 'Tanglake' THEN 'Zoarces viviparus'
    END AS species,
    CASE art WHEN 'Abborre' THEN 'perch' WHEN 'Tanglake' THEN 'eelpout' END AS species_en,
    CASE kon
        WHEN 'M' THEN 'Male'
        WHEN 'F' THEN 'Female'
        WHEN 'X' THEN 'Mixed'
        WHEN 'H' THEN 'Hermaphrodite'
        WHEN 'I' THEN 'Immature'
    END AS sex,
    CASE organ WHEN 'LEVER' THEN 'Liver' WHEN 'MUSKEL' THEN 'Muscle' ELSE organ END AS organ,
    CASE provplatstyp
        WHEN 'PaverkadMiljo' THEN 'Impacted'
        WHEN 'Ej_bedomd_okand' THEN 'Unknown'
        WHEN 'Bakgrund' THEN 'Reference'
        WHEN 'Punktkalla' THEN 'Point source'
        WHEN 'LokalBakgrund' THEN 'Impacted background'
        WHEN 'Industrihamn' THEN 'Industrial harbour'
    END AS laboratory,
    CASE WHEN provplatsnamn IN ('Sa1', 'Da1', 'Ha1') THEN 'Oxelosund_' ELSE '' END
        || provplatsnamn AS station_name,
    CASE
        WHEN enhet IN ('ug.g-1.tv-1', 'mg.kg-1.tv-1') THEN 'ug.g-1.dw-1'
        WHEN enhet = 'ng.g-1.tv-1' THEN 'ng.g-1.dw-1'
        WHEN enhet IN ('ng.g-1.vv-1', 'ug.kg-1.vv-1') THEN 'ng.g-1.ww-1'
        WHEN enhet = 'mg.kg-1.vv-1' THEN 'ug.g-1.ww-1'
        WHEN enhet = 'pg.g-1.vv-1' THEN 'pg.g-1.ww-1'
        WHEN enhet IN ('mg.kg-1.lv-1', 'ug.g-1.lv-1') THEN 'ug.g-1.lw-1'
        WHEN enhet = 'ng.g-1.lv-1' THEN 'ng.g-1.lw-1'
        WHEN enhet = 'pg.g-1.lv-1' THEN 'pg.g-1.lw-1'
    END AS unit,
    CASE
        WHEN matvstd IS NULL THEN '>LOQ'
        WHEN matvstd = 'q' THEN '<LOQ'
        WHEN matvstd = 'b' THEN '<LOD'
        WHEN matvstd = 'Ja' THEN '>LOD, <LOQ'
    END AS loq_lod,
    coalesce(matvstd IN ('q', 'b', 'Ja'), false) AS is_censored,
    coalesce(
        art IN ('Abborre', 'Tanglake')
            AND provplatsmiljo = 'HAV-BRACKV'
            AND media = 'Biota'
            AND year(sampling_date) BETWEEN 2014 AND 2023,
        false
    ) AS in_scope,
    coalesce(provtagningssyfte NOT IN ('NMO', 'SCREENING', 'OVRIGT', 'KO'), false) AS is_regional
FROM dated_observations
