"""Readers for stored tables, paginated feature services, workbooks and lookup files."""
