"""Word counts kept current as text lines land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from transitlens import schemas
from transitlens.operators.text import word_count
from transitlens.streaming import FILES_PER_BATCH, apply_trigger


def start_word_count_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Token counts over the text lines landed so far; the table at
    ``out_dir`` is replaced with the current counts after each batch."""
    reader = spark.readStream.schema(schemas.TEXT_LINES).option("maxFilesPerTrigger", max_files_per_trigger)
    counts = word_count(reader.parquet(landing_dir))

    def each_batch(current: DataFrame, batch_id: int) -> None:
        current.write.mode("overwrite").parquet(out_dir)

    writer = counts.writeStream.outputMode("complete").foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return apply_trigger(writer, trigger).start()
