"""The curated ping table: each ping once, cleaned, in folders by day.

One folder holds two tables that the same job writes: ``part=curated``, and
``part=set_aside`` with the pings of no known vehicle, unchanged, with the
reason.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators.fleet import clean_ping_values, set_aside_reason
from transitlens.operators.gps import dedup_pings
from transitlens.plans.workspace import ensure_checkpoint_root
from transitlens.schemas import STORED_PINGS

CURATED, SET_ASIDE = "curated", "set_aside"


def sort_pings(pings: DataFrame) -> DataFrame:
    """The first landing of each ping, with the ``part`` it belongs to:
    cleaned if its vehicle is known, else unchanged with the ``reason``."""
    known = set_aside_reason(F.col("vehicle_id")).isNull()
    return dedup_pings(pings).withColumns({
        **{name: F.when(known, value).otherwise(F.col(name)) for name, value in clean_ping_values().items()},
        "reason": set_aside_reason(F.col("vehicle_id")),
        "part": F.when(known, CURATED).otherwise(SET_ASIDE),
        "day": F.to_date("timestamp"),
    })


def read_pings(spark: SparkSession, path: str, part: str = CURATED) -> DataFrame:
    """One of the two tables that :func:`load_pings` keeps at ``path``."""
    rows = spark.read.schema(STORED_PINGS).parquet(path).where((F.col("part") == part) & F.col("ping_id").isNotNull())
    return rows.drop("part") if part == SET_ASIDE else rows.drop("part", "reason")


def load_pings(spark: SparkSession, pings: DataFrame, path: str) -> None:
    """Load landed pings into the tables at ``path``.

    Only the days of these pings are read and replaced.  Their stored pings
    take part in the choice of first landings, so loading pings again, or
    late ones for an old day, neither doubles nor loses any.  Copies of a
    ping in different loads must share the day of ``timestamp``.

    A stored day that loses its last ping to the other table must be replaced
    too: an empty row, which readers skip, stands for each stored day.
    """
    try:
        stored = spark.read.schema(STORED_PINGS).parquet(path)
    except AnalysisException:
        rows = sort_pings(pings)
    else:
        ensure_checkpoint_root(spark)
        days = pings.select(F.to_date("timestamp").alias("day")).distinct()
        stored = stored.join(days, "day", "left_semi")
        both = pings.unionByName(stored.where("ping_id IS NOT NULL").select(pings.columns))
        replaced = stored.select("part", "day").distinct()
        rows = sort_pings(both).unionByName(replaced, allowMissingColumns=True).checkpoint()
    (
        rows.hint("rebalance", F.col("part"), F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part", "day")
        .parquet(path)
    )
