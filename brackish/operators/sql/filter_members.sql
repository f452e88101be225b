SELECT row_id, lokal, ar, antal_fiskar, fetthalt_muskel
FROM fish_sheet
WHERE lokal IN ('Lilla Värtan', 'Strömmen', 'Brunnsviken')
