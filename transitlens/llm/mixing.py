"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, in a shuffled order, form one long stream of words that is cut
into blocks of equal length and starts over when it ends.  The mix is a row of slots of one
block each.  The golden ratio gives slot number t the point frac(t * 0.618...); where the
point falls among the summed weights decides the slot's source.  Such points spread so
evenly that any stretch of the mix has nearly the right shares.  A source's slots take its
blocks in order.

Positions in a stream and ranks of slots are running sums over a third of all rows or more,
so both are summed in parts first: within small parts, and over the parts' totals.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from transitlens.llm import text_arrays as ta
from transitlens.llm.rows import found, map_texts

#: Weights of the sources in order, repeating.
WEIGHTS = (5, 2, 1)
#: Times its own size that a source may give at most.
MOST_REPEATS = 3
BLOCK_WORDS = 512
#: Documents and slots summed together.
PART_ROWS = 20_000
SLOTS_PER_PART = 1 << 16
GOLDEN = 0.6180339887498949


def capped_targets(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_REPEATS) -> np.ndarray:
    """Share the sum of ``sizes`` by ``weights``; what a source would get beyond ``most``
    times its size goes to the others by weight, until none is above."""
    targets, free, left = np.zeros(len(sizes)), sizes > 0, float(sizes.sum())
    while free.any():
        share = left * weights / weights[free].sum()
        full = free & (share > most * sizes)
        if not full.any():
            targets[free] = share[free]
            break
        targets[full] = most * sizes[full]
        left -= targets[full].sum()
        free &= ~full
    return targets


def _sizes(texts: pa.Array) -> dict[str, pa.Array]:
    n = [np.diff(ta.words(block).offsets) for block in ta.blocks(texts)]
    return {"size": pa.array(np.concatenate(n) if n else [], pa.int64())}


def stream_positions(sized: DataFrame) -> DataFrame:
    """Add to rows of ``source`` and ``size`` where each one begins in its source's
    shuffled stream of words (``begins``)."""
    parts = max(1, -(-sized.count() // PART_ROWS))
    order = F.xxhash64(F.lit(7), "doc_id", "fingerprint")
    rows = sized.withColumn("part", F.pmod(F.shiftright(order, 20), F.lit(parts))).withColumn("place", order)
    totals = rows.groupBy("number", "part").agg(F.sum("size").alias("in_part"))
    before = totals.withColumn("before", F.sum("in_part").over(W.partitionBy("number").orderBy("part")) - F.col("in_part"))
    own = F.sum("size").over(W.partitionBy("number", "part").orderBy("place", "doc_id").rowsBetween(W.unboundedPreceding, 0))
    return (rows.withColumn("own", own - F.col("size")).join(before.drop("in_part"), ["number", "part"])
            .withColumn("begins", F.col("own") + F.col("before")).drop("part", "place", "own", "before"))


def _slots(batches, bounds: np.ndarray, n_slots: int):
    """Slots of the given parts: the number of the source of each and its rank among the
    source's slots in the part."""
    for batch in batches:
        for part in batch.column(0).to_pylist():
            slot = np.arange(part * SLOTS_PER_PART, min((part + 1) * SLOTS_PER_PART, n_slots))
            point = (part * (SLOTS_PER_PART * GOLDEN % 1.0) + np.arange(len(slot)) * GOLDEN) % 1.0
            number = np.searchsorted(bounds, point, "right").clip(max=len(bounds) - 1)
            order = np.argsort(number, kind="stable")
            rank = np.empty(len(slot), np.int64)
            rank[order] = np.arange(len(slot)) - np.searchsorted(number[order], number[order])
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (np.full(len(slot), part), slot, number, rank)],
                                             names=["slot_part", "slot", "number", "rank"])


SLOT_COLUMNS = "slot_part long, slot long, number long, rank long"


def schedule(spark, blocks: np.ndarray) -> DataFrame:
    """Slots of a mix in which source number i has ``blocks[i]`` slots: ``slot``, ``number``
    of the source and ``rank`` of the slot among the source's.  The points miss a source's
    number by a few slots at most; these are left out, or follow at the end."""
    n_slots = int(blocks.sum())
    bounds = np.cumsum(blocks) / max(n_slots, 1)
    parts = spark.range(-(-n_slots // SLOTS_PER_PART))
    slots = parts.mapInArrow(partial(_slots, bounds=bounds, n_slots=n_slots), SLOT_COLUMNS)
    counts = slots.groupBy("number", "slot_part").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.sum("n").over(W.partitionBy("number").orderBy("slot_part")) - F.col("n"))
    # Spark takes the slots for few, as they come from a short range; they must not be broadcast.
    ranked = slots.hint("merge").join(before, ["number", "slot_part"]).select("slot", "number", (F.col("rank") + F.col("before")).alias("rank"))
    wanted = spark.createDataFrame([(i, int(n)) for i, n in enumerate(blocks)], "number long, wanted long")
    given = counts.groupBy("number").agg(F.sum("n").alias("given"))
    late = (wanted.join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0)))
            .filter("given < wanted").select("number", F.explode(F.sequence("given", F.col("wanted") - 1)).alias("rank"))
            .select((F.col("rank") + n_slots).alias("slot"), "number", "rank"))
    return ranked.join(F.broadcast(wanted), "number").filter("rank < wanted").drop("wanted").unionByName(late)


def mix_sources(docs: DataFrame, weights=WEIGHTS, most: float = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of all documents, and what it was made from.

    First: for each piece of a document in the mix its ``slot``, ``doc_id``, ``fingerprint`` and
    ``words``, repeats included.  Second: for each document ``doc_id``, ``fingerprint``, ``size``,
    and its source's ``number``, ``source_size`` and ``target``.  Null texts have size 0, and
    documents without words have no piece.  A null source is one of its own, the last.
    One row for each source goes to the driver.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("fingerprint"), "text")
    sized = found(map_texts(sized, "size long", _sizes, keep=("doc_id", "source", "fingerprint")),
                  "doc_id", "source", "fingerprint").checkpoint()
    sources = sorted(((r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                     key=lambda s: (s[0] is None, s[0] or ""))
    sizes = np.array([n for _, n in sources], float)
    targets = capped_targets(sizes, np.array([weights[i % len(weights)] for i in range(len(sources))], float), most)
    table = spark.createDataFrame(
        [(name, i, int(n), float(t)) for i, ((name, n), t) in enumerate(zip(sources, targets))],
        "name string, number long, source_size long, target double")
    known = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")

    # A block is cut where the stream starts over, so it may hold the end and the start of it.
    words = np.rint(targets).astype(np.int64)
    slots = schedule(spark, -(-words // block_words)).join(F.broadcast(table.drop("name")), "number").select(
        "slot", "number", "source_size", (F.col("rank") * block_words).alias("from"),
        F.least((F.col("rank") + 1) * block_words, F.rint("target").cast("long")).alias("to"))
    first = F.floor(F.col("from") / F.col("source_size")) * F.col("source_size")
    turns = F.explode(F.sequence(first, F.col("to") - 1, F.col("source_size")))
    pieces = slots.withColumn("turn", turns).select(
        "slot", "number", (F.greatest("from", "turn") - F.col("turn")).alias("from"),
        (F.least("to", F.col("turn") + F.col("source_size")) - F.col("turn")).alias("to"))
    split = lambda a, b: F.explode(F.sequence(F.floor(F.col(a) / block_words), F.floor((F.col(b) - 1) / block_words)))
    pieces = pieces.withColumn("cell", split("from", "to"))
    ends = stream_positions(known.filter("size > 0")).withColumn("ends", F.col("begins") + F.col("size"))
    cells = ends.select("doc_id", "fingerprint", "number", "begins", "ends", split("begins", "ends").alias("cell"))
    low, high = F.greatest("from", "begins", F.col("cell") * block_words), F.least("to", "ends", (F.col("cell") + 1) * block_words)
    mix = pieces.hint("merge").join(cells, ["number", "cell"]).select("slot", "doc_id", "fingerprint", (high - low).alias("words")).filter("words > 0")
    return mix, known


def mixing_report(docs: DataFrame) -> DataFrame:
    """For each document its size and how many of its words the mix takes."""
    mix, known = mix_sources(docs)
    taken = mix.groupBy("doc_id", "fingerprint").agg(F.sum("words").alias("taken"))
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & F.col("a.fingerprint").eqNullSafe(F.col("b.fingerprint"))
    return known.alias("a").join(taken.hint("merge").alias("b"), same, "left").select(
        "a.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "number")
