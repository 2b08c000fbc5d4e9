"""Upkeep of the curated feed tables: merging small files, and version history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import config, schemas
from transitlens.operators.feeds import road_disruptions_from_json
from transitlens.operators.history import disruption_versions, usable_road_polls
from transitlens.plans.workspace import ensure_checkpoint_root
from transitlens.sources import curated

FEED_TABLES = {
    config.ROAD_FEED: (curated.ROAD_TABLE, schemas.ROAD_ROWS),
    config.LINE_FEED: (curated.LINE_TABLE, schemas.LINE_ROWS),
    config.BIKE_FEED: (curated.BIKE_TABLE, schemas.BIKE_ROWS),
}


def _by_day(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("day").agg(
        F.count_distinct("poll").alias("polls"), F.count(F.lit(1)).alias("row_count"), F.count_distinct("file").alias(name))


def merge_days(spark: SparkSession, root: str, target: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write the curated tables at ``root`` to the new folder ``target`` with few
    files a day; return per feed and day what was merged.

    ``root`` stays as it is, so a run that fails leaves it complete; jobs move
    to ``target`` once this returns.  There, polls can be refreshed as before.
    A poll's rows stay in one file, so a day never gets more files than polls.

    Opening the small files takes most of the time.  They are read twice: to
    report on them, which also tells how many files a day needs, and to merge them.
    """
    ensure_checkpoint_root(spark)
    reports = []
    for feed, (table, schema) in FEED_TABLES.items():
        stored = curated.read_stored_rows(spark, curated.table_dir(root, table), schema)
        rows = stored.where("pos IS NOT NULL").withColumn("day", F.to_date("timestamp"))
        before = _by_day(rows, "files_before").checkpoint()
        files = before.select("day", F.ceil(F.col("row_count") / rows_per_file).alias("files"))
        path = curated.merged_dir(curated.table_dir(target, table))
        (
            rows.drop("file").join(files, "day")
            .withColumn("part", F.pmod(F.xxhash64("poll"), F.col("files")))
            .repartition("day", "part")
            .drop("part", "files")
            .write.partitionBy("day")
            .parquet(path)
        )
        merged = curated.read_stored_rows(spark, curated.table_dir(target, table), schema)
        after = _by_day(merged.withColumn("day", F.to_date("timestamp")), "files_after").select("day", "files_after")
        reports.append(before.join(after, "day").select(
            F.lit(feed).alias("feed"), "day", "polls", "row_count", "files_before", "files_after"))
    return reduce(DataFrame.unionByName, reports)


def refresh_disruption_versions(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Add the polls of ``responses`` to the road history kept at ``root`` and
    return all versions of all disruptions.

    The history keeps each poll's flattened rows, so bodies are read once and
    a poll that lands late, or again, takes its place in the order.
    """
    polls = responses.where(F.col("feed") == config.ROAD_FEED).select("poll").distinct()
    usable = usable_road_polls(responses).withColumn("pos", F.lit(0).cast("bigint"))
    tables = [(usable, "usable_polls", schemas.USABLE_POLLS),
              (road_disruptions_from_json(responses), curated.ROAD_TABLE, schemas.ROAD_ROWS)]
    for rows, name, schema in tables:
        curated.replace_polls(rows, curated.table_dir(root, name), polls, schema)
    return disruption_versions(*[
        curated.read_feed_rows(spark, curated.table_dir(root, name), schema) for _, name, schema in tables])
