"""Curated Parquet tables partitioned by poll.

Writes replace only the partitions of the polls being written (dynamic
partition overwrite): history stays, a rerun of the same polls rewrites the
same rows, and a feed with no rows for a poll leaves no partition for it.
Where an earlier run left one, it is replaced by a single row without a
``pos``, which marks the poll as empty and which readers skip.

Old polls may have been merged into few files a day, in a folder beside the
table (``merged_dir``).  A poll written again later has its own partition,
which then counts instead of its merged rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from transitlens.plans.workspace import ensure_checkpoint_root

ROAD_TABLE = "road_disruptions"
LINE_TABLE = "line_status"
BIKE_TABLE = "bike_points"
SCORECARD_TABLE = "scorecard"
HEALTH_TABLE = "feed_health"


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_poll_partitions(df: DataFrame, path: str, partition_by: str = "poll") -> None:
    """Overwrite the ``partition_by`` partitions present in ``df``.

    Each partition becomes one file.  Opening files takes longer than
    filling them, so the partitions are dealt over all cores, however few
    rows they have; tasks move their own files into the staging folder.
    """
    tasks = 3 * df.sparkSession.sparkContext.defaultParallelism
    (
        df.repartition(tasks, partition_by)
        .sortWithinPartitions(partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy(partition_by)
        .parquet(path)
    )


def read_poll_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a poll-partitioned table with its declared schema.  A filter or
    semi-join on ``poll`` prunes partitions.  A table never written reads
    as empty."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def merged_dir(path: str) -> str:
    """Where the merged days of the feed table at ``path`` are."""
    return f"{path.rstrip('/')}_by_day"


def read_stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a feed table, empty ones included, with the ``file`` each is in."""
    def stored(folder: str) -> DataFrame:
        return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames(), F.col("_metadata.file_path").alias("file"))

    tables = []
    for folder in (path, merged_dir(path)):
        try:
            tables.append(stored(folder))
        except AnalysisException:
            tables.append(None)
    recent, merged = tables
    if merged is None:
        return recent if recent is not None else spark.createDataFrame([], StructType([*schema, StructField("file", StringType())]))
    if recent is None:
        return merged
    return merged.join(recent.select("poll").distinct(), "poll", "left_anti").select(recent.columns).unionByName(recent)


def replace_polls(rows: DataFrame, path: str, polls: DataFrame, schema: StructType) -> None:
    """Make ``rows`` all that the feed table at ``path`` holds for ``polls``.

    Each of the polls that is stored already adds an empty row, dropped again
    if the poll has rows now, so a poll that lost its rows gets replaced too.
    """
    ensure_checkpoint_root(rows.sparkSession)
    stored = only_polls(read_stored_rows(rows.sparkSession, path, schema).select("poll"), polls).distinct().checkpoint()
    if not stored.isEmpty():
        both = rows.unionByName(stored, allowMissingColumns=True)
        found = F.count("pos").over(Window.partitionBy("poll"))
        rows = both.withColumn("_found", found).where("pos IS NOT NULL OR _found = 0").drop("_found")
    write_poll_partitions(rows, path)


def replace_batch_polls(rows: DataFrame, path: str, polls: DataFrame, schema: StructType) -> None:
    """As :func:`replace_polls`, for the polls of a micro-batch: only folders
    of polls that have no rows now are looked for, however long the history.
    ``rows`` are read twice and should be persisted."""
    spark = rows.sparkSession
    gone = [r.poll for r in polls.join(rows.select("poll").distinct(), "poll", "left_anti").select("poll").collect()]
    if gone:
        stored = []
        for folder in (f"{path}/poll={{{','.join(map(str, gone))}}}", merged_dir(path)):
            try:
                df = spark.read.schema(schema).option("basePath", folder if folder == merged_dir(path) else path).parquet(folder)
            except AnalysisException:
                continue
            stored += [r.poll for r in df.where(F.col("poll").isin(gone)).select("poll").distinct().collect()]
        if stored:
            empty = spark.createDataFrame([(poll,) for poll in sorted(set(stored))], "poll bigint")
            rows = rows.unionByName(empty, allowMissingColumns=True)
    write_poll_partitions(rows, path)


def write_batch_rows(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's rows, one per poll, in a folder of its own; a
    replayed batch replaces it.  They count instead of earlier rows of the
    same polls (see :func:`read_latest_rows`)."""
    (
        rows.withColumn("landing_batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("landing_batch")
        .parquet(path)
    )


def read_latest_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Each poll's row from the last batch that wrote one."""
    rows = read_poll_partitions(spark, path, StructType([*schema, StructField("landing_batch", LongType())]))
    latest = rows.groupBy("poll").agg(F.max_by(F.struct(*schema.fieldNames()), "landing_batch").alias("row"))
    return latest.select("row.*")


def read_feed_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a feed table written by :func:`replace_polls`."""
    return read_stored_rows(spark, path, schema).where(F.col("pos").isNotNull()).drop("file")


def only_polls(df: DataFrame, polls: DataFrame) -> DataFrame:
    """Rows of ``df`` whose poll is in ``polls``; on a poll-partitioned
    table Spark turns this semi-join into partition pruning."""
    return df.join(polls.select("poll").distinct(), "poll", "left_semi")

