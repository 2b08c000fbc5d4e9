"""CSV snapshots: one folder per poll, values that survive a read-back.

Quoted values may hold commas, doubled quotes and CR/LF line breaks, so
the writer quotes and doubles quotes (RFC 4180 style) and the reader parses
records, not lines (``multiLine``).  Neither side trims white space.  A
multi-line file cannot be split between tasks, so each poll folder is
written by one task and read as whole files; parallelism comes from the
number of polls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# When a flat snapshot was taken, at the end of its file name: date, time, microseconds.
TAKEN_AT = r"([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})_([0-9]{6})\.csv$"

# Options shared by the writer and the reader.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_csv_snapshots(df: DataFrame, path: str, partition_by: Sequence[str] = ("poll",)) -> None:
    """Write ``df`` as CSV with a header, one folder per partition value.
    Only the partitions present in ``df`` are replaced; others stay."""
    (
        df.repartition(*partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(*partition_by)
        .csv(path)
    )


def read_csv_snapshots(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a folder of CSV snapshots with a header; one row per record,
    values spanning lines included.  With a schema the columns are typed
    by it (partition columns such as ``poll`` come from the folder names);
    without one, types are inferred, at the cost of an extra pass."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def read_flat_snapshots(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read flat snapshot files, one per poll and named by the time they were
    taken (``roads_20260412_101519_751676.csv``), into the columns of ``schema``
    and ``snapshot_time``, the time in the file name.

    Each file's columns are matched by its own header, whatever their order;
    those that it lacks are NULL.  ``pos`` is a record's place in its file and
    ``poll`` the file's time in microseconds since 1970.  Reading a file whose
    header has other names, or one twice, fails and names the file.
    """
    names = schema.fieldNames()
    # One more than a fitting header can have, so that a longer one shows.
    cells = StructType([StructField(f"c{i}", StringType()) for i in range(len(names) + 1)])
    records = spark.read.options(**CSV_OPTIONS | {"header": "false"}).option("multiLine", "true").schema(cells).csv(path)
    in_file = Window.partitionBy("file").orderBy("record")
    rows = records.select(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("record"),
                          F.array(*cells.fieldNames()).alias("cells"))
    rows = rows.withColumns({"header": F.array_compact(F.first("cells").over(in_file)),
                             "pos": (F.row_number().over(in_file) - 2).cast("bigint")})

    known = F.array(*[F.lit(name) for name in names])
    fits = (F.size(F.array_except("header", known)) == 0) & (F.size(F.array_distinct("header")) == F.size("header"))
    refusal = F.concat(F.lit("the header of "), "file", F.lit(" does not fit: "), F.array_join("header", ", "))
    rows = rows.where(F.when(fits, F.col("pos") >= 0).otherwise(F.raise_error(refusal).cast("boolean")))

    taken = F.regexp_extract("file", TAKEN_AT, 0)
    time = F.regexp_replace(taken, TAKEN_AT, "$1-$2-$3 $4:$5:$6.$7").try_cast("timestamp_ntz")
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)

    def value(name: str) -> Column:
        place = F.nullif(F.array_position("header", name), F.lit(0).cast("bigint"))
        return F.get("cells", (place - 1).cast("int"))

    given = {"poll": since, "pos": F.col("pos")}
    return rows.select(time.alias("snapshot_time"), *[
        given.get(f.name, value(f.name)).try_cast(f.dataType).alias(f.name) for f in schema])
