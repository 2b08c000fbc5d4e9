"""Flattening the three JSON feeds into typed rows, one table per feed.

Each usable response becomes one row per array item (road, bike) or per
line-and-status entry (line), keyed by (poll, pos) where pos is the item's
0-based place in the response.  ``pos`` keeps the response order, which
Spark's partitions do not.

Parallelism comes from the number of responses: one body is parsed by one
task, and only the declared keys are materialised by the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens import config, schemas
from transitlens.functions import json_body
from transitlens.functions.values import (
    blank_to_null,
    decimal_text_to_int,
    text_to_bool,
    utc_text_to_timestamp,
)
from transitlens.operators.responses import first_successful_response


def usable_items(responses: DataFrame, feed: str, body_schema) -> DataFrame:
    """(poll, poll_time, url, items) for each chosen response of ``feed``
    with status 200; ``items`` is NULL unless the body is usable.

    The feed filter reaches the Parquet scan.  The body is parsed once, in a
    projection, and that parse also decides usability; callers explode
    ``items`` (NULL explodes to no rows) rather than filter on it, so the
    optimizer has no filter to push below the parse and repeat it.
    """
    chosen = first_successful_response(
        responses.where(F.col("feed") == feed), keep_poll_time=True
    ).where(F.col("status_code") == 200)
    return chosen.select("poll", "poll_time", "url", json_body.usable_items(F.col("body"), body_schema).alias("items"))


def explode_items(generated: DataFrame) -> DataFrame:
    """Keep the rows of real items.  The outer generator plus this filter
    on its output stops the optimizer from inferring a non-empty-array
    filter and pushing it, with a second parse, below the projection."""
    return generated.where(F.col("pos").isNotNull())


def _never_empty(items: Column) -> Column:
    """The array, or one NULL element if it is empty.  Bound to a lambda variable, it is computed once."""
    return F.transform(F.array(items), lambda i: F.when(F.size(i) == 0, F.array(F.lit(None))).otherwise(i))[0]


def road_disruptions_from_json(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One typed row per disruption item of each usable road response.

    With ``keep_empty``, a usable response without items has a row too, at
    pos 0 and without values, so the row at pos 0 stands for the poll.
    """
    items = usable_items(responses, config.ROAD_FEED, schemas.ROAD_BODY)
    own = _never_empty(F.col("items")) if keep_empty else F.col("items")
    exploded = explode_items(items.select("poll", "poll_time", "url", F.posexplode_outer(own).alias("pos", "it")))
    it = F.col("it")
    return exploded.select(
        F.col("poll"),
        F.col("pos").cast("bigint").alias("pos"),
        blank_to_null(it["id"]).alias("disruption_id"),
        blank_to_null(it["category"]).alias("category"),
        blank_to_null(it["severity"]).alias("severity"),
        blank_to_null(it["location"]).alias("location"),
        blank_to_null(it["comments"]).alias("comments"),
        utc_text_to_timestamp(it["lastModifiedTime"]).alias("last_modified"),
        F.col("poll_time").alias("timestamp"),
        F.lit(config.ROAD_SOURCE).alias("data_source"),
        F.col("url").alias("endpoint_used"),
    )


def line_status_from_json(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per line-and-status entry of each usable line response.

    Lines are walked in array order and, within each, its statuses in
    order; a line with two statuses gives two rows and one with a missing,
    null or empty list gives none.  pos numbers the rows of that walk.
    With ``keep_empty``, a usable response without rows has one at pos 0, without values.
    """
    items = usable_items(responses, config.LINE_FEED, schemas.LINE_BODY)
    entries = F.flatten(
        F.transform(
            F.col("items"),
            lambda line: F.transform(
                F.coalesce(line["lineStatuses"], F.array()),
                lambda status: F.struct(
                    line["id"].alias("id"),
                    line["name"].alias("name"),
                    status["statusSeverityDescription"].alias("status"),
                ),
            ),
        )
    )
    entries = _never_empty(entries) if keep_empty else entries
    exploded = explode_items(items.select("poll", "poll_time", F.posexplode_outer(entries).alias("pos", "e")))
    e = F.col("e")
    return exploded.select(
        F.col("poll"),
        F.col("pos").cast("bigint").alias("pos"),
        blank_to_null(e["id"]).alias("line_id"),
        blank_to_null(e["name"]).alias("line_name"),
        blank_to_null(e["status"]).alias("status"),
        F.col("poll_time").alias("timestamp"),
        F.lit(config.LINE_SOURCE).alias("data_source"),
    )


# Station property key -> output column; values stay text here.
BIKE_PROPERTIES = {
    "NbBikes": "bikes_available",
    "NbEmptyDocks": "empty_docks",
    "NbDocks": "docks_total",
    "InstallDate": "install_date",
    "Locked": "locked",
    "Temporary": "temporary",
}


def _property(entries, key: str):
    """Value of the last entry with this exact key (NULL if none)."""
    matching = F.filter(entries, lambda e: e["key"] == F.lit(key))
    return blank_to_null(F.try_element_at(matching, F.lit(-1))["value"])


def bike_points_from_json(responses: DataFrame) -> DataFrame:
    """One row per station of each usable bike response, the key/value
    property list pivoted into columns; values are kept as text."""
    items = usable_items(responses, config.BIKE_FEED, schemas.BIKE_BODY)
    exploded = explode_items(items.select("poll", "poll_time", F.posexplode_outer("items").alias("pos", "it")))
    it = F.col("it")
    entries = F.coalesce(it["additionalProperties"], F.array())
    props = [_property(entries, key).alias(col) for key, col in BIKE_PROPERTIES.items()]
    return exploded.select(
        F.col("poll"),
        F.col("pos").cast("bigint").alias("pos"),
        blank_to_null(it["id"]).alias("bikepoint_id"),
        blank_to_null(it["commonName"]).alias("name"),
        it["lat"].alias("lat"),
        it["lon"].alias("lon"),
        *props,
        F.col("poll_time").alias("timestamp"),
        F.lit(config.BIKE_SOURCE).alias("data_source"),
    )


def cast_bike_counts(bike_points: DataFrame) -> DataFrame:
    """Type the bike rows: counts to INT (decimal text truncated toward
    zero), flags to BOOLEAN ('true'/'false' in any case); bad values NULL."""
    return bike_points.withColumns(
        {
            "bikes_available": decimal_text_to_int(F.col("bikes_available")),
            "empty_docks": decimal_text_to_int(F.col("empty_docks")),
            "docks_total": decimal_text_to_int(F.col("docks_total")),
            "locked": text_to_bool(F.col("locked")),
            "temporary": text_to_bool(F.col("temporary")),
        }
    )


def bike_rows(responses: DataFrame) -> DataFrame:
    """Typed bike station rows: the flattened bike feed with counts cast."""
    return cast_bike_counts(bike_points_from_json(responses))


FALLBACK_COLUMNS = (
    "poll", "pos", "data_source", "timestamp", "disruption_id", "category", "severity",
    "location", "comments", "last_modified", "endpoint_used", "line_id", "line_name", "status",
)


def feed_fallback(road: DataFrame, line: DataFrame) -> DataFrame:
    """Per poll, its road rows if it has any, otherwise its line rows, in
    one schema told apart by ``data_source``.  Polls with neither give no
    rows.

    Both feeds' rows are unioned and a per-poll window says whether the poll
    has road rows: one shuffle by poll (a poll's rows come from one response
    per feed, so partitions stay bounded), each feed parsed once, no join.
    """
    both = road.withColumn("_is_road", F.lit(1)).unionByName(
        line.withColumn("_is_road", F.lit(0)), allowMissingColumns=True
    )
    flagged = both.withColumn("_poll_has_road", F.max("_is_road").over(Window.partitionBy("poll")))
    kept = flagged.where((F.col("_is_road") == 1) | (F.col("_poll_has_road") == 0))
    return kept.select(*FALLBACK_COLUMNS)
