"""The operations refresh: landed responses -> curated tables -> scorecard.

1. Choose one response per (poll, feed) and keep the usable ones.
2. Flatten road, line and bike bodies into typed rows.
3. Write each feed's rows into a curated table partitioned by poll,
   replacing only the polls processed.
4. Compute the per-poll scorecard from the curated tables just written
   (read back with partition pruning), so the bodies are parsed once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from transitlens import schemas
from transitlens.operators import feeds, kpis
from transitlens.sources import curated


@dataclass(frozen=True)
class CuratedTables:
    road: DataFrame
    line: DataFrame
    bike: DataFrame


def flatten(responses: DataFrame) -> CuratedTables:
    return CuratedTables(
        road=feeds.road_disruptions_from_json(responses),
        line=feeds.line_status_from_json(responses),
        bike=feeds.bike_rows(responses),
    )


def write_curated(flat: CuratedTables, polls: DataFrame, curated_root: str, replace=curated.replace_polls) -> None:
    """Replace the curated partitions of ``polls`` with the rows of ``flat``.

    The three feeds are independent jobs (each reads only its own feed's
    rows), so they are submitted together and share the cluster.
    """
    writes = [(flat.road, curated.ROAD_TABLE, schemas.ROAD_ROWS), (flat.line, curated.LINE_TABLE, schemas.LINE_ROWS),
              (flat.bike, curated.BIKE_TABLE, schemas.BIKE_ROWS)]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(replace, df, curated.table_dir(curated_root, name), polls, schema)
                   for df, name, schema in writes]
        for future in futures:
            future.result()


def read_curated(spark: SparkSession, curated_root: str, polls: DataFrame | None = None) -> CuratedTables:
    """The curated tables, restricted to ``polls`` when given."""
    def load(name, schema):
        df = curated.read_feed_rows(spark, curated.table_dir(curated_root, name), schema)
        return df if polls is None else curated.only_polls(df, polls)

    return CuratedTables(
        road=load(curated.ROAD_TABLE, schemas.ROAD_ROWS),
        line=load(curated.LINE_TABLE, schemas.LINE_ROWS),
        bike=load(curated.BIKE_TABLE, schemas.BIKE_ROWS),
    )


def refresh_operations(spark: SparkSession, responses: DataFrame, polls: DataFrame, curated_root: str) -> DataFrame:
    """Run the refresh for ``polls`` from ``responses`` and return their
    scorecard rows (one per poll, zeros where a feed had no usable data).

    Only responses of the given polls are processed; their curated
    partitions are replaced and all other polls' partitions stay.
    """
    batch = curated.only_polls(responses, polls)
    write_curated(flatten(batch), polls, curated_root)
    tables = read_curated(spark, curated_root, polls)
    return kpis.ops_scorecard(polls, tables.road, tables.line, tables.bike)


def refresh_bounded_batch(responses: DataFrame, polls: DataFrame, curated_root: str, scorecard_dir: str, batch_id: int) -> None:
    """Refresh a bounded set of polls (a micro-batch's worth): flatten its
    responses once, keep the rows while writing the curated partitions, and
    write the scorecard rows of those polls from the same rows, without
    listing the curated tables."""
    flat = flatten(responses)
    flat = CuratedTables(flat.road.persist(), flat.line.persist(), flat.bike.persist())
    try:
        write_curated(flat, polls, curated_root, curated.replace_batch_polls)
        curated.write_batch_rows(kpis.ops_scorecard(polls, flat.road, flat.line, flat.bike), scorecard_dir, batch_id)
    finally:
        for df in (flat.road, flat.line, flat.bike):
            df.unpersist()
