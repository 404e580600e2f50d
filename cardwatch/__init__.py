"""cardwatch: card-transaction fraud analytics on Apache Spark.

The library turns labelled transactions, raw scoring requests and the logs a
scoring service writes into Spark jobs: data validation, time-based splits,
merchant and account features with point-in-time joins, random-forest
training and evaluation with cost-based thresholds, batch and streaming
scoring, and distribution-drift monitoring with Kolmogorov-Smirnov tests.

Every operator takes and returns DataFrames; the jobs in ``cardwatch.plans``
and ``cardwatch.streaming`` compose them over a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
