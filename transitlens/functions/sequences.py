"""Ordered-sequence helpers that stay parallel when one key is hot.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one
task.  When one key holds a large share of the data (a shared default
vehicle id, a rail line present in every poll, or no key at all for a
global order) that task becomes the job.  These helpers split each key's
sequence into consecutive buckets of the order column, run the window per
(key, bucket), and stitch bucket boundaries through a small table that has
one row per (key, bucket).  Results are exact: they equal the plain window.

The bucket expression must be non-decreasing along the order, e.g. a time
bucket of the ordering timestamp or an integer division of a dense index.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_seq_bucket"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _epoch_micros(ts: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")


def time_bucket(ts: str, width_seconds) -> Column:
    """Integer bucket of a TIMESTAMP_NTZ column: whole multiples of
    ``width_seconds`` (a number or a Column) since 1970-01-01, free of any
    time zone."""
    width = width_seconds if isinstance(width_seconds, Column) else F.lit(width_seconds)
    return F.floor(_epoch_micros(ts) / (width.cast("bigint") * F.lit(1_000_000).cast("bigint"))).cast("bigint")


def adaptive_width_seconds(df: DataFrame, keys: Sequence[str], ts: str, target_rows: int,
                           min_seconds: int = 1, max_seconds: int = 86400) -> Column:
    """A bucket width, in seconds, that puts about ``target_rows`` rows of
    the densest key into one bucket: an hour scaled by target over the
    largest (key, hour) row count, clamped to [min_seconds, max_seconds].

    It is a scalar subquery over one partially aggregated count per
    (key, hour), so the plan stays lazy and follows the data: the hotter the
    hottest key, the narrower the buckets.
    """
    hour = time_bucket(ts, 3600)
    densest = df.groupBy(*keys, hour.alias("_hour")).count().agg(F.max("count").alias("m")).scalar()
    width = F.lit(3600.0 * target_rows) / F.coalesce(densest, F.lit(1)).cast("double")
    return F.least(F.greatest(F.floor(width), F.lit(min_seconds)), F.lit(max_seconds)).cast("bigint")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    out: str = "prev",
) -> DataFrame:
    """Add struct column ``out`` holding the ``carry`` columns of the previous
    row of the same ``keys`` in ``order`` (NULL for a key's first row).

    ``order`` must be a total order within a key (add a tie-breaker).
    """
    keys, order, carry = list(keys), list(order), list(carry)
    df = df.withColumn(_BUCKET, bucket)
    carried = F.struct(*_cols(carry))
    in_bucket = Window.partitionBy(*_cols(keys), F.col(_BUCKET)).orderBy(*_cols(order))
    df = df.withColumn(out, F.lag(carried).over(in_bucket))

    # Last row of every (key, bucket), then the last row of the key's
    # previous non-empty bucket.  One row per (key, bucket): small.
    last = df.groupBy(*keys, _BUCKET).agg(F.max_by(carried, F.struct(*_cols(order))).alias("_last"))
    across = Window.partitionBy(*_cols(keys)).orderBy(F.col(_BUCKET))
    boundary = last.select(*keys, _BUCKET, F.lag("_last").over(across).alias("_boundary"))

    df = df.join(boundary, [*keys, _BUCKET], "left")
    return df.withColumn(out, F.coalesce(F.col(out), F.col("_boundary"))).drop("_boundary", _BUCKET)


def segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    starts: Callable[[Column, Column], Column],
    out: str = "segment",
) -> DataFrame:
    """Split each key's sequence into segments and add ``out``, the struct
    of the ``order`` columns of the segment's first row.

    ``starts(prev, cur)`` says whether the row ``cur`` opens a new segment
    given the row before it, ``prev``; both are structs of the ``carry``
    columns.  A key's first row always opens one.  ``order`` must be a
    total order within a key.

    One shuffle by (key, bucket) and one window pass; a small table with
    one row per (key, bucket) carries the previous bucket's last row and
    latest segment start across bucket boundaries.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    key_cols = _cols(keys)
    df = df.withColumn(_BUCKET, bucket)
    cur = F.struct(*_cols(carry))
    pos = F.struct(*_cols(order))
    in_bucket = Window.partitionBy(*key_cols, F.col(_BUCKET)).orderBy(*_cols(order))
    prev = F.lag(cur).over(in_bucket)
    # Starts decided inside the bucket: rows that have a previous row there.
    local = df.withColumn("_prev", prev).withColumn(
        "_local_start", F.when(F.col("_prev").isNotNull() & starts(F.col("_prev"), cur), pos)
    )
    local = local.withColumn(
        "_local_segment",
        F.last("_local_start", ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)),
    )

    summary = local.groupBy(*keys, _BUCKET).agg(
        F.min_by(cur, pos).alias("_first"),
        F.min(pos).alias("_first_pos"),
        F.max_by(cur, pos).alias("_last"),
        F.max("_local_start").alias("_latest_local"),
    )
    across = Window.partitionBy(*key_cols).orderBy(F.col(_BUCKET))
    summary = summary.withColumn("_prev_last", F.lag("_last").over(across))
    first_opens = F.col("_prev_last").isNull() | starts(F.col("_prev_last"), F.col("_first"))
    summary = summary.withColumn("_first_opens", first_opens).withColumn(
        "_bucket_latest", F.coalesce(F.col("_latest_local"), F.when(F.col("_first_opens"), F.col("_first_pos")))
    )
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last("_bucket_latest", ignorenulls=True).over(before)
    boundary = summary.select(
        *keys, _BUCKET,
        F.when(F.col("_first_opens"), F.col("_first_pos")).otherwise(carried).alias("_entry_segment"),
    )
    joined = local.join(boundary, [*keys, _BUCKET], "left")
    return joined.withColumn(out, F.coalesce(F.col("_local_segment"), F.col("_entry_segment"))).drop(
        "_prev", "_local_start", "_local_segment", "_entry_segment", _BUCKET
    )


def dense_index(df: DataFrame, order: Sequence[str], bucket: Column, out: str = "idx") -> DataFrame:
    """Number all rows 0, 1, 2, ... in ``order`` (a total order) without a
    single-partition window: row numbers within each bucket plus the count
    of rows in all earlier buckets."""
    order = list(order)
    df = df.withColumn(_BUCKET, bucket)
    in_bucket = Window.partitionBy(F.col(_BUCKET)).orderBy(*_cols(order))
    df = df.withColumn("_rn", F.row_number().over(in_bucket))
    counts = df.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col(_BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    df = df.join(offsets, _BUCKET, "left")
    return df.withColumn(out, (F.col("_offset") + F.col("_rn") - 1).cast("bigint")).drop("_rn", "_offset", _BUCKET)


def with_latest(events: DataFrame, states: DataFrame, time: str, order: Sequence[str], bucket: Callable[[str], Column],
                out: str = "state") -> DataFrame:
    """Add to each event the struct of the latest state whose ``time`` is not
    after the event's (NULL before the first one).

    Events and states share the ``time`` column; ``order`` names the state
    columns that decide between states of one time.  Both are sorted together
    within a time bucket, and the latest state of each bucket is handed on to
    the buckets after it, so events are shuffled once and never to one task.
    """
    state = F.struct(time, *order, *[c for c in states.columns if c not in (time, *order)])
    event = F.struct(*_cols(events.columns))
    both = events.select(time, event.alias("_event")).unionByName(states.select(time, state.alias("_state")), allowMissingColumns=True)
    both = both.withColumn(_BUCKET, bucket(time))
    # At the same time, states come before events.
    so_far = Window.partitionBy(_BUCKET).orderBy(F.col(time), F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    buckets = both.groupBy(_BUCKET).agg(F.max("_state").alias("_last")).select(_BUCKET, F.max("_last").over(before).alias("_before"))
    found = both.withColumn("_latest", F.max("_state").over(so_far)).where("_event IS NOT NULL")
    return found.join(buckets, _BUCKET).select("_event.*", F.coalesce("_latest", "_before").alias(out))
