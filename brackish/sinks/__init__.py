"""Writers for published tables, exports, reports and incremental batch tables."""
