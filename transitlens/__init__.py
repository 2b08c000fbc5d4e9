"""transitlens: transport-operations analytics on Spark.

The package turns landed responses of three live JSON feeds (road
disruptions, rail line status, bike-share stations) into typed tables,
computes per-poll operational KPIs and a scorecard, tracks how the feeds
change between polls, summarises GPS pings from fleet vehicles and runs
small text jobs (delimited staff records, word counts).

Every operator is a function from DataFrames to a DataFrame built from
Spark's DataFrame, SQL and Structured Streaming APIs.  The caller owns the
SparkSession; only the jobs in ``transitlens.plans`` and
``transitlens.streaming`` write anything.
"""

__version__ = "0.1.0"
