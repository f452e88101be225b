"""Reports on harmonised measurements: summaries, trends, comparisons and station networks."""
