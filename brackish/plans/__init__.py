"""The two harmonisation plans. Both map input DataFrames to the target layout without writing."""
