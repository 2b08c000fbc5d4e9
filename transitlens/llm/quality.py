"""Quality of texts by logistic regression on hashed word n-grams.

Terms are runs of letters and digits and runs of other marks, so that "word!!" gives two.  A
term that repeats the one before it counts as the same common term, whatever it says.  Each
single term and each pair of neighbours adds one to a bin chosen by its hash; the bins are scaled
to length 1.  Most of them are 0, so a score is a sparse dot product.

Weights follow the regularised leader: for each bin, the sum of adjusted gradients and that of
squared ones give the weight that would have been best so far, less a penalty that keeps the bins
that say little at 0.  The sample is dealt to shards, each of which goes through its rows from
the same state; the mean of their states is the next pass's start.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import text_arrays as ta
from transitlens.llm.rows import fold, found, map_texts

BITS = 18
#: Of three folds of documents, the one whose labels are never read.
FOLDS, HELD_OUT = 3, 1
#: Labelled rows that training reads at most (about), chosen by a hash of the id.
TRAINING_ROWS = 20_000
SHARDS, PASSES = 4, 2
#: Learning rate and its start, and the pull of weights to 0 by their size and by its square.
RATE, START, PULL, SQUARE_PULL = 1.0, 1.0, 0.1, 0.1
THRESHOLD = 0.5

MARKS = ta.NOT_SPACE & ~ta.ALNUM
_AGAIN = np.uint64(0x5EED5EED5EED5EED)


class State(NamedTuple):
    """By bin, sums of adjusted and of squared gradients; the last bin is in every text."""

    gradients: np.ndarray
    squares: np.ndarray

    @classmethod
    def new(cls) -> State:
        return cls(np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1))

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.gradients[at]
        return -np.sign(z) * np.maximum(np.abs(z) - PULL, 0) / ((START + np.sqrt(self.squares[at])) / RATE + SQUARE_PULL)

    def learn(self, bins: np.ndarray, values: np.ndarray, label: int) -> None:
        weights, before = self.weights(bins), self.squares[bins]
        gradient = (sigmoid(weights @ values) - label) * values
        after = before + gradient * gradient
        self.gradients[bins] += gradient - (np.sqrt(after) - np.sqrt(before)) / RATE * weights
        self.squares[bins] = after


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _bins(block: ta.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The non-zero bins of a block's texts in order of rows, their values, and, one longer
    than the rows, each row's first."""
    kinds = [ta.words(block, kind) for kind in (ta.ALNUM, MARKS)]
    starts = np.concatenate([words.starts for words in kinds])
    order = np.argsort(starts, kind="stable")
    terms = np.concatenate([words.hashes for words in kinds])[order]
    rows = np.searchsorted(block.offsets, starts[order], "right") - 1
    neighbours = rows[1:] == rows[:-1]
    again = np.flatnonzero(neighbours & (terms[1:] == terms[:-1])) + 1
    terms[again] = _AGAIN
    pairs = ta.mix(terms[:-1] * ta.BASE + terms[1:])[neighbours]
    keys = np.concatenate([rows, rows[1:][neighbours]]) << BITS
    keys |= (np.concatenate([terms, pairs]) >> np.uint64(64 - BITS)).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(keys >> BITS, np.arange(len(block.offsets)))
    rows = keys >> BITS
    length = np.sqrt(np.bincount(rows, counts.astype(float) ** 2, len(block.offsets) - 1))
    return keys & ((1 << BITS) - 1), counts / length[rows], offsets


def _vectors(texts: pa.Array) -> dict[str, pa.Array]:
    parts = [_bins(block) for block in ta.blocks(texts)]
    sizes = np.concatenate([[0], *(np.diff(offsets) for _, _, offsets in parts)])
    offsets = pa.array(np.cumsum(sizes), pa.int32())
    column = lambda i, kind: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([[], *(p[i] for p in parts)]), kind, safe=False))
    return {"bins": column(0, pa.int32()), "values": column(1, pa.float32())}


def _pass(start: State) -> Callable[[pa.Table], pa.Table]:
    """A function that goes from ``start`` through a shard's rows, in an order that depends on
    the documents alone, and returns the state it ends with."""
    def learn(rows: pa.Table) -> pa.Table:
        state = State(start.gradients.copy(), start.squares.copy())
        for batch in rows.sort_by("place").select(["bins", "values", "label"]).to_batches():
            for bins, values, label in zip(*batch.columns):
                bins, values = np.asarray(bins.values), np.asarray(values.values, float)
                state.learn(np.append(bins, 1 << BITS), np.append(values, 1.0), label.as_py())
        used = np.flatnonzero(state.squares)
        return pa.table({"bins": [used.astype(np.int32)], "gradients": [state.gradients[used]], "squares": [state.squares[used]]})

    return learn


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights by bin from ``labels`` (``doc_id`` once each and ``label``, 0 or 1), of which about
    ``training_rows`` are read.  Without labels all weights are 0."""
    share = min(1.0, training_rows / max(labels.count(), 1))
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The ids of so few rows can go to every task, so no text has to move.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    known = known.select("text", "label", F.xxhash64("text", "doc_id").alias("place"))
    vectors = found(map_texts(known, "bins array<int>, values array<float>", _vectors, keep=("label", "place")),
                    F.pmod("place", F.lit(SHARDS)).alias("shard"), "label", "place").checkpoint()
    state = State.new()
    for _ in range(PASSES):
        shards = vectors.groupBy("shard").applyInArrow(
            _pass(state), "bins array<int>, gradients array<double>, squares array<double>").toArrow()
        state = State.new()
        for row in shards.to_batches():
            for bins, *sums in zip(*row.columns):
                for total, own in zip(state, sums):
                    total[np.asarray(bins.values)] += np.asarray(own.values) / shards.num_rows
    return state.weights()


def _score(texts: pa.Array, weights: np.ndarray) -> dict[str, pa.Array]:
    scores = [np.zeros(0)]
    for block in ta.blocks(texts):
        bins, values, offsets = _bins(block)
        n = len(offsets) - 1
        scores.append(sigmoid(weights[-1] + np.bincount(np.repeat(np.arange(n), np.diff(offsets)), weights[bins] * values, n)))
    return {"score": pa.array(np.concatenate(scores), pa.float64())}


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document from 0 to 1: the higher, the likelier its ``quality`` is 1.

    Labels of held-out documents are never read; a null label doesn't count, and of several for
    one id the largest does.  Null and empty texts, and those of white space alone, get the score
    that the share of good texts gives; without any labels all scores are 0.5.  Repeated rows are
    scored each, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    labels = labels.filter(F.col("quality").isin(0, 1) & (fold(F.col("doc_id"), FOLDS) != HELD_OUT)).groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("label"))
    scored = map_texts(docs, "score double", partial(_score, weights=train(docs, labels).astype(np.float32)))
    return found(scored, "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out")).withColumn(
        "predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
