"""Statistical models of harmonised measurements.

Spark aggregates the data into summaries whose size is independent of the input size, and only these
summaries are passed to a numerical solver. The machine learning models use Spark ML.
"""
