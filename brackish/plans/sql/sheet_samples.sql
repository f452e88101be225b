-- What each row of the wide sheet says about its sample.
SELECT
    row_id,
    try_cast(trunc(ar) AS int) AS year,
    coalesce(lokal, 'NA') || '_' || coalesce(year::varchar, 'NA') AS specimen_id,
    lokal AS station_name,
    try_cast(trunc(antal_fiskar) AS int) AS number_individuals,
    fetthalt_muskel AS fat_percentage,
    coalesce(lokal IN ('Lilla Värtan', 'Strömmen', 'Brunnsviken'), false) AS is_chosen
FROM fish_sheet
