"""Repeated passages, byte for byte, by column-wise construction of a collection's suffix order.

Every string of LENGTH bytes that occurs more than once goes.  Each such string is looked up by
its anchor, the run of ANCHOR bytes in it that ranks first by hash; equal strings have equal
anchors at the same place.  Neighbouring strings with one anchor form a context.  An anchor that
occurs once can't be part of a repeat.

The contexts of an anchor form a collection of short documents, lined up at the anchor.  From
right to left, each round inserts one byte of every document: it updates the order of their
suffixes, as in building a Burrows-Wheeler transform, and the common prefixes of neighbours.
A suffix that shares LENGTH bytes with a neighbour begins a repeated string.  The contexts reach
a task as one sequential, sorted run from the shuffle's files and are taken in small parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import text_arrays as ta
from transitlens.llm.rows import found, map_texts
from transitlens.llm.text_arrays import span_hashes

LENGTH, ANCHOR = 400, 64
#: Anchors to choose from in a string, and places on which a lined-up context may lie.
CHOICES = LENGTH - ANCHOR + 1
WIDTH = CHOICES - 1 + LENGTH
#: Bytes of a text whose anchors are sought together; positions take the low bits of a rank.
PIECE = 1 << 20
#: Contexts whose columns are inserted together, and most that one anchor may have for that.
TOGETHER, MOST_CONTEXTS = 4096, 20_000


def _contexts(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, hash, start, number of strings and place of the anchor of each context of a text."""
    for begin in range(0, len(data) - LENGTH + 1, PIECE - LENGTH):
        piece = data[begin:begin + PIECE - 1]
        strings = len(piece) - LENGTH + 1
        if strings <= 0:
            return
        sums = ta.prefix_hashes(piece)
        at = np.arange(len(piece) - ANCHOR + 1)
        grams = ta.mix(span_hashes(sums, at, at + ANCHOR))
        ranks = (grams & np.uint64(2**64 - PIECE)) | at.astype(np.uint64)
        # The least of each CHOICES neighbours: from its block's end back, and from the next block's start.
        full = np.full(-(-len(ranks) // CHOICES) * CHOICES, np.uint64(2**64 - 1))
        full[:len(ranks)] = ranks
        full = full.reshape(-1, CHOICES)
        ahead = np.minimum.accumulate(full, axis=1).ravel()
        behind = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:strings], ahead[CHOICES - 1:CHOICES - 1 + strings])
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        n = np.diff(np.append(starts, strings))
        anchors = (least[starts] & np.uint64(PIECE - 1)).astype(np.int64)
        yield (ta.signed(grams[anchors]), ta.signed(ta.mix(span_hashes(sums, starts, starts + n + LENGTH - 1))),
               starts + begin, n, anchors - starts)
        if begin + len(piece) >= len(data):
            return


CONTEXT = "array<struct<anchor: long, context: long, start: long, n: long, lead: long>>"
_context_type = pa.struct([(x, pa.int64()) for x in ("anchor", "context", "start", "n", "lead")])


def _cut(texts: pa.Array) -> dict[str, pa.Array]:
    data, offsets = ta.column_bytes(texts)
    parts, sizes = [], [0]
    for a, b in zip(offsets[:-1], offsets[1:]):
        own = list(_contexts(data[a:b])) if b - a >= LENGTH else []
        parts += own
        sizes.append(sum(len(x[0]) for x in own))
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
    values = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_context_type))
    return {"contexts": pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), values)}


def repeated_starts(group: np.ndarray, lead: np.ndarray, strings: list[np.ndarray]) -> np.ndarray:
    """For contexts in order of their anchor (``group``), whether the string that begins at each of
    the CHOICES places up to the anchor also begins there in another context of the group."""
    rows = len(group)
    columns = np.full((WIDTH, rows), 256, np.int64)  # 256: no byte here
    for i, (first, text) in enumerate(zip(CHOICES - 1 - lead, strings)):
        columns[first:first + len(text), i] = text
    repeated = np.zeros((rows, CHOICES), bool)
    order, common = np.arange(rows), np.zeros(rows + 1, np.int64)
    for column in range(WIDTH - 1, -1, -1):
        byte = columns[column][order]
        key = group[order] * 257 + byte
        moved = np.argsort(key, kind="stable")
        key, before, now = key[moved], moved[:-1], moved[1:]
        shared = common[now]
        apart = np.flatnonzero((key[1:] == key[:-1]) & (now != before + 1))
        if len(apart):
            # Neighbours that weren't share the least of all that lay between them.
            ranges = np.stack([before[apart] + 1, now[apart] + 1], axis=1).ravel()
            shared[apart] = np.minimum.reduceat(common, ranges)[::2]
        common[1:rows] = np.where((key[1:] == key[:-1]) & (byte[moved][1:] < 256), shared + 1, 0)
        order = order[moved]
        if column < CHOICES:
            repeated[order, column] = np.maximum(common[:-1], common[1:]) >= LENGTH
    return repeated


RANGES = "anchor long, context long, froms array<long>, tos array<long>"


def _ranges(table: pa.Table) -> pa.RecordBatch:
    anchor, context, lead, n = (table.column(i).to_numpy() for i in range(4))
    data, offsets = ta.column_bytes(table.column(4).combine_chunks())
    group = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))
    repeated = repeated_starts(group, lead, [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
    froms, tos = [], []
    for own, first, size in zip(repeated, CHOICES - 1 - lead, n):
        edges = np.flatnonzero(np.diff(own[first:first + size].astype(np.int8), prepend=0, append=0))
        froms.append(edges[::2])
        tos.append(edges[1::2])
    lists = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(context), pa.array(froms, lists), pa.array(tos, lists)],
                                      names=["anchor", "context", "froms", "tos"])


def _insert_columns(batches) -> Iterator[pa.RecordBatch]:
    """Takes contexts sorted by anchor, whole anchors at a time."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        while len(waiting) > TOGETHER:
            anchor = waiting.column(0).to_numpy()
            cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            fitting = cuts[cuts <= TOGETHER]
            if not len(cuts):
                break
            cut = int(fitting[-1] if len(fitting) else cuts[0])
            yield _ranges(waiting.slice(0, cut))
            waiting = waiting.slice(cut)
    if waiting is not None and len(waiting):
        yield _ranges(waiting)


def _strings(batches) -> Iterator[pa.RecordBatch]:
    """The bytes of each context, from its text."""
    for batch in batches:
        data, offsets = ta.column_bytes(batch.column(0))
        wanted = batch.column(1)
        row = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
        anchor, context, start, n, lead = (x.to_numpy() for x in wanted.flatten().flatten())
        begin = offsets[row] + start
        for i in range(0, len(row), 10_000):
            part = slice(i, i + 10_000)
            texts = [data[a:b].tobytes() for a, b in zip(begin[part], begin[part] + n[part] + LENGTH - 1)]
            yield pa.RecordBatch.from_arrays([*(pa.array(x[part]) for x in (anchor, context, lead, n)), pa.array(texts, pa.binary())],
                                             names=["anchor", "context", "lead", "n", "string"])


def _single_strings(batches) -> Iterator[pa.RecordBatch]:
    """Hashes of every single string of each context."""
    second = ta.mix(ta.BYTE_VALUES)
    for batch in batches:
        anchor, context = (batch.column(i).to_numpy() for i in range(2))
        data, offsets = ta.column_bytes(batch.column(4))
        for a, c, i, j in zip(anchor, context, offsets[:-1], offsets[1:]):
            at = np.arange(j - i - LENGTH + 1)
            hashes = [ta.signed(ta.mix(span_hashes(ta.prefix_hashes(data[i:j], v), at, at + LENGTH))) for v in (ta.BYTE_VALUES, second)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), a)), pa.array(np.full(len(at), c)), pa.array(at),
                                              *map(pa.array, hashes)], names=["anchor", "context", "place", "one", "two"])


def _ranges_by_count(contexts: DataFrame) -> DataFrame:
    """The same ranges for anchors with more contexts than one task should hold: their strings
    are counted one by one, each anchor over many tasks."""
    strings = contexts.mapInArrow(_single_strings, "anchor long, context long, place long, one long, two long")
    often = strings.groupBy("one", "two").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    places = strings.join(often, ["one", "two"]).groupBy("anchor", "context").agg(F.collect_list("place").alias("froms"))
    return places.select("anchor", "context", "froms", F.transform("froms", lambda x: x + 1).alias("tos"))


def repeated_ranges(docs: DataFrame, most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """For each row of ``doc_id``, ``fingerprint`` and ``text`` that has repeated strings, the places
    (``froms``, ``tos``, exclusive) where they begin."""
    ids = ["doc_id", "fingerprint"]
    cut = map_texts(docs, f"contexts {CONTEXT}", _cut, keep=ids)
    contexts = found(cut, *ids).select(*ids, F.explode("contexts").alias("c")).select(*ids, "c.*").checkpoint()
    # Written first: a join right on top of a grouping can't split the rows of a frequent key.
    counts = contexts.groupBy("anchor").agg(F.count("*").alias("times"), F.min("context").alias("least"),
                                            F.max("context").alias("most")).filter("times > 1").checkpoint()
    # All strings of a context that occurs twice are repeated.  One of each different context is compared.
    again = contexts.join(counts.select("anchor", (F.col("least") == F.col("most")).alias("alike")), "anchor").checkpoint()
    different = again.filter("not alike").groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct(*ids, "start", "n", "lead")).alias("one")).checkpoint()
    wanted = different.groupBy("one.doc_id", "one.fingerprint").agg(F.collect_list(F.struct(
        "anchor", "context", "one.start", "one.n", "one.lead")).alias("wanted"))
    same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & docs["fingerprint"].eqNullSafe(wanted["fingerprint"])
    strings = docs.join(wanted, same).select("text", "wanted").mapInArrow(
        _strings, "anchor long, context long, lead long, n long, string binary")
    by_anchor = lambda df: df.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_insert_columns, RANGES)
    crowded = different.groupBy("anchor").agg(F.count("*").alias("contexts")).filter(
        F.col("contexts") > most_contexts).select("anchor").checkpoint()
    if crowded.isEmpty():
        ranges = by_anchor(strings)
    else:
        strings = strings.checkpoint()
        ranges = by_anchor(strings.join(crowded, "anchor", "left_anti")).union(
            _ranges_by_count(strings.join(crowded, "anchor", "left_semi")))
    # Written first, as a join of joins can't split the rows of a frequent context either.
    judged = different.select("anchor", "context", "copies").join(ranges, ["anchor", "context"], "left").checkpoint()
    whole = F.col("alike") | (F.col("copies") > 1)
    places = again.join(judged, ["anchor", "context"], "left").select(
        *ids, F.when(whole, F.array("start")).otherwise(F.transform("froms", lambda x: x + F.col("start"))).alias("froms"),
        F.when(whole, F.array(F.col("start") + F.col("n"))).otherwise(F.transform("tos", lambda x: x + F.col("start"))).alias("tos"))
    return places.filter("size(froms) > 0").groupBy(*ids).agg(
        F.flatten(F.collect_list("froms")).alias("froms"), F.flatten(F.collect_list("tos")).alias("tos"))


def _remove(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.column_bytes(batch.column(1))
        froms, tos = (batch.column(i).to_pylist() for i in (2, 3))
        rows = []
        for a, b, starts, ends in zip(offsets[:-1], offsets[1:], froms, tos):
            text, change = data[a:b], np.zeros(b - a + 1, np.int64)
            if starts:
                np.add.at(change, np.array(starts), 1)
                np.add.at(change, np.array(ends) + LENGTH - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = text[~gone].tobytes()
            rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
        n, removed, spans, kept = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in (n, removed, spans)),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeats_report(docs: DataFrame, most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """For each document its bytes, how many lie in repeated strings, in how many runs, and a
    digest of what is left.  Null counts as empty; rows that repeat are repeats of each other."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("fingerprint"), "text")
    ranges = repeated_ranges(docs, most_contexts)
    same = docs["doc_id"].eqNullSafe(ranges["doc_id"]) & docs["fingerprint"].eqNullSafe(ranges["fingerprint"])
    return docs.join(ranges, same, "left").select(docs["doc_id"], "text", "froms", "tos").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
