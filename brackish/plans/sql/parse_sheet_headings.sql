-- uses: heading_parts
SELECT sheet_column, source_unit, basis, tissue, contaminant, unit, organ FROM heading_parts
