-- uses: sheet_samples
SELECT row_id, lokal, ar, specimen_id FROM fish_sheet JOIN sheet_samples USING (row_id)
