"""Choosing and validating the landed HTTP responses of each poll.

The poller tries a feed's endpoints in order.  A non-200 status moves on to
the next endpoint; a transport error (no status) or any 200 ends the search.
The landed table may hold exact copies of a response (same response_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens import schemas
from transitlens.functions.json_body import usable_items

_CHOSEN_FIELDS = ("response_id", "attempt", "url", "status_code", "body", "poll_time")


def first_successful_response(responses: DataFrame, keep_poll_time: bool = False) -> DataFrame:
    """Per (poll, feed), the attempt the poller settles on: the smallest
    attempt whose status is 200 or NULL.  A (poll, feed) where every attempt
    failed with another status has no row.

    Copies of a response carry the same attempt, so ``min_by`` collapses
    them; the partial aggregate does so before the shuffle, so at most one
    body per (poll, feed) and map task crosses the network.
    """
    candidates = responses.where((F.col("status_code") == 200) | F.col("status_code").isNull())
    chosen = candidates.groupBy("poll", "feed").agg(
        F.min_by(
            F.struct(*[F.col(c) for c in _CHOSEN_FIELDS]),
            F.struct(F.col("attempt"), F.col("response_id")),
        ).alias("r")
    )
    cols = ["poll", "feed", "r.response_id", "r.attempt", "r.url", "r.status_code", "r.body"]
    if keep_poll_time:
        cols.append("r.poll_time")
    return chosen.select(*cols)


def usable_responses(responses: DataFrame) -> DataFrame:
    """Chosen responses with status 200 whose body is a JSON array of
    objects (possibly empty), with ``n_items``, the number of elements.
    Anything else yields no row and no error.

    The count passes through an outer generator: a filter on a generator's
    output isn't pushed below the parse, which would repeat it.
    """
    chosen = first_successful_response(responses).where(F.col("status_code") == 200)
    items = usable_items(F.col("body"), schemas.ANY_OBJECT_ARRAY)
    count = F.explode_outer(F.transform(F.array(items), lambda i: F.when(i.isNotNull(), F.size(i))))
    return chosen.select("poll", "feed", "response_id", "url", "body", count.alias("n_items")).where(
        F.col("n_items").isNotNull()
    )


def response_outcome(status: str = "status_code", body: str = "body"):
    """Outcome of one attempt: transport_error, http_error, usable or bad_body."""
    usable = usable_items(F.col(body), schemas.ANY_OBJECT_ARRAY).isNotNull()
    return (
        F.when(F.col(status).isNull(), F.lit("transport_error"))
        .when(F.col(status) != 200, F.lit("http_error"))
        .when(usable, F.lit("usable"))
        .otherwise(F.lit("bad_body"))
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Daily attempts per feed and outcome, to monitor endpoint reliability:
    ``attempts`` (copies count once) and ``polls`` with such an attempt.

    The outcome is computed where the row is read, so bodies never cross a
    shuffle; copies are then removed on the small (response_id, ...) rows.
    """
    attempts = responses.select(
        "response_id",
        "poll",
        "feed",
        F.to_date("poll_time").alias("day"),
        response_outcome().alias("outcome"),
    ).dropDuplicates(["response_id"])
    return attempts.groupBy("feed", "day", "outcome").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("poll").alias("polls"),
    )
