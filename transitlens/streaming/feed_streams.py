"""Feed refresh and feed health kept current as responses land.

Responses of one poll can land in several micro-batches, hours late and
twice.  Each micro-batch first stores its raw rows in a landed table
partitioned by (hour of the poll, landing_batch) -- a replayed batch
overwrites its own partitions -- and then recomputes every poll it touched
from *all* landed rows of that poll (reading only those hours' folders).
Per-poll results are stored by batch, and a poll's last one counts.  The
state lives in files, not in the state store, so late responses of old polls
cost only the work of their hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from transitlens import schemas
from transitlens.operators import feeds, health
from transitlens.plans.ops_refresh import refresh_bounded_batch
from transitlens.sources import curated
from transitlens.streaming import FILES_PER_BATCH, apply_trigger

LANDED_TABLE = "landed_responses"


def _landed_schema() -> StructType:
    return StructType([*schemas.API_RESPONSES.fields, StructField("hour", LongType()), StructField("landing_batch", LongType())])


def _hour() -> Column:
    """The hour of a poll as a number.  All responses of a poll share its time."""
    return F.date_format("poll_time", "yyyyMMddHH").cast("bigint")


def land_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store a micro-batch's raw responses under (hour, landing_batch)."""
    (
        batch.withColumns({"hour": _hour(), "landing_batch": F.lit(batch_id).cast("bigint")})
        .repartition("hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour", "landing_batch")
        .parquet(curated.table_dir(root, LANDED_TABLE))
    )


def landed_for(batch: DataFrame, root: str) -> DataFrame | None:
    """All landed responses so far, copies included, of the polls in
    ``batch``; None if it has none.  Only the folders of those polls' hours
    are listed and read, however long the history."""
    table = curated.table_dir(root, LANDED_TABLE)
    hours = [r.hour for r in batch.where("poll IS NOT NULL").select(_hour().alias("hour")).distinct().collect()]
    if not hours:
        return None
    landed = batch.sparkSession.read.schema(_landed_schema()).option("basePath", table).parquet(*[f"{table}/hour={h}" for h in hours])
    return curated.only_polls(landed.select(*schemas.API_RESPONSES.fieldNames()), batch)


def _response_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int) -> DataFrame:
    reader = spark.readStream.schema(schemas.API_RESPONSES).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_ops_refresh_stream(
    spark: SparkSession,
    landing_dir: str,
    polls: DataFrame,
    out_root: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep the curated tables and the scorecard current as responses land.

    ``polls`` is the static poll table.  Outputs under ``out_root``: the
    curated road, line and bike tables, partitioned by poll, and
    ``scorecard``, partitioned by the batch that wrote a poll's row.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            land_batch(batch, batch_id, out_root)
            responses = landed_for(batch, out_root)
            if responses is None:
                return
            touched = curated.only_polls(polls, batch)
            refresh_bounded_batch(responses, touched, out_root,
                                  curated.table_dir(out_root, curated.SCORECARD_TABLE), batch_id)
        finally:
            batch.unpersist()

    writer = (
        _response_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return apply_trigger(writer, trigger).start()


def read_stream_scorecard(spark: SparkSession, out_root: str) -> DataFrame:
    """The scorecard rows written so far, one per poll that has landed."""
    return curated.read_latest_rows(
        spark, curated.table_dir(out_root, curated.SCORECARD_TABLE), schemas.SCORECARD
    )


def start_feed_health_stream(
    spark: SparkSession,
    landing_dir: str,
    polls: DataFrame,
    out_root: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep per-poll row counts and signatures current as responses land;
    the change flags are computed when the table is read, so a late
    earlier poll becomes the baseline."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            land_batch(batch, batch_id, out_root)
            responses = landed_for(batch, out_root)
            if responses is None:
                return
            touched = curated.only_polls(polls, batch)
            rows = health.feed_health_rows(
                touched,
                feeds.road_disruptions_from_json(responses),
                feeds.line_status_from_json(responses),
            )
            curated.write_batch_rows(rows, curated.table_dir(out_root, curated.HEALTH_TABLE), batch_id)
        finally:
            batch.unpersist()

    writer = (
        _response_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return apply_trigger(writer, trigger).start()


def read_stream_health(spark: SparkSession, out_root: str) -> DataFrame:
    """Feed health of the polls landed so far, flags against the earliest
    of them."""
    rows = curated.read_latest_rows(spark, curated.table_dir(out_root, curated.HEALTH_TABLE), schemas.FEED_HEALTH)
    return health.with_change_flags(rows)
