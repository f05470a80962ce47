"""revpulse: review analytics on Spark.

Collect landed blog-search responses into stored review tables, label
sentiment with word lists, extract keywords, report rating, sentiment and
volume trends, flag rising complaint terms and export dashboard tables.
Every operator is a function from DataFrames to a DataFrame, so the same
code runs as a batch job or inside a Structured Streaming micro-batch.
"""

__version__ = "0.1.0"
