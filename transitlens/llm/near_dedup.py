"""Near duplicates by a chosen-path similarity join of word shingles.

A tree sends each document down by minwise tokens: the shingle of the document that a random
function ranks first.  Two documents take the same branch with the probability that is their
similarity, so like ones stay together and others soon part.  A node with too many documents
branches again and again, along several functions; a small one compares all its documents, by
sketches of their tokens.  Independent trees repeat this until hardly a similar pair is missed.

Of a node's similar pairs, those of a maximum spanning forest are enough to keep together what
belongs together.  They are confirmed on the documents' full sets of shingles.  Where sketches
can't tell on which side of the threshold a pair lies, further forests give it substitutes.

What that leaves open is settled last, with full sets at hand, as far as documents are still
apart: those with further pairs in doubt, and those of nodes that stay crowded however they
branch, which are compared with the whole node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import text_arrays as ta
from transitlens.llm.components import components
from transitlens.llm.rows import found, free_name, map_texts

SHINGLE = 5
#: Percent of the union that two sets must share.
SIMILARITY = 75
#: With ten trees, a pair at the threshold parts in all of them once in a million times.
TREES = 10
#: Functions of a sketch; each gives two bytes.
SKETCH = 256
#: Most documents that a node compares; functions that a larger one branches along.
NODE_ROWS, BRANCHES = 2000, 3
#: Standard deviations of a sketch's estimate that count as doubt, and forests in case of doubt.
DOUBT, FORESTS = 3.3, 3

_factors = np.random.default_rng(11).integers(0, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    for block in ta.blocks(texts):
        hashes, offsets = ta.shingles(ta.words(block), SHINGLE)
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield np.unique(hashes[a:b])


def _sketch(texts: pa.Array) -> dict[str, pa.Array]:
    sizes, sums, tokens, sketches = [], [], [], []
    for own in shingle_sets(texts):
        sizes.append(len(own))
        # Equal sets have equal sums; two of them make 128 bits.
        sums.append(np.array([own.sum(), ta.mix(own + np.uint64(1)).sum()], np.uint64).tobytes())
        first = np.full(SKETCH, 2**64 - 1, np.uint64)
        for i in range(0, len(own), 4096):
            np.minimum(first, (own[None, i:i + 4096] * _factors[:, None]).min(axis=1), out=first)
        first = ta.mix(first)
        tokens.append(ta.signed(first[:TREES]).tolist() if len(own) else [])
        sketches.append(first.astype(np.uint16).tobytes())
    return {"n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(sums, pa.binary()),
            "tokens": pa.array(tokens, pa.list_(pa.int64())), "sketch": pa.array(sketches, pa.binary())}


def _with_sizes(nodes: DataFrame) -> DataFrame:
    """Nodes of more than one document, with their number ``n``.  The numbers are written first: a join
    right on top of a grouping can't split the rows of a large node."""
    return nodes.join(nodes.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1").checkpoint(), "node")


def tree_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``node`` and ``doc`` for every node to compare, at most about NODE_ROWS documents each,
    and, with their number ``n``, for the nodes that stay crowded, if any.

    Nodes that are too large branch again, as long as that makes them smaller: with a branch that
    holds more than its share of a node, comparing the whole node is less work.  Such a node is
    mostly one large group of like documents.  It is also dealt out at random, which joins most of
    a group whose members are all alike."""
    level = _with_sizes(sets.select("doc", F.posexplode("tokens").alias("tree", "token"))
                        .select("doc", "tree", F.xxhash64("tree", "token").alias("node"))).checkpoint()
    nodes, crowded, depth = level.filter(F.col("n") <= NODE_ROWS).select("node", "doc"), None, 0
    while not (large := level.filter(F.col("n") > NODE_ROWS)).isEmpty():
        place = lambda i: (TREES + (F.col("tree") + depth * TREES) * BRANCHES + i) % SKETCH * 2 + 1
        branched = large.join(sets.select("doc", "sketch"), "doc").select(
            "doc", "tree", F.col("node").alias("parent"), F.col("n").alias("before"), F.explode(F.array(*(
                F.xxhash64("node", F.lit(i), F.substring("sketch", place(i), F.lit(2))) for i in range(BRANCHES)))).alias("node"))
        branched = _with_sizes(branched).checkpoint()
        full = branched.filter((F.col("n") > NODE_ROWS) & (F.col("n") * BRANCHES > F.col("before"))).select(
            F.col("parent").alias("full")).distinct().checkpoint()
        stay = large.join(F.broadcast(full), F.col("node") == F.col("full"), "left_semi").select("node", "doc", "n")
        crowded = stay if crowded is None else crowded.union(stay)
        parts = F.ceil(F.col("n") / NODE_ROWS)
        nodes = nodes.union(stay.select(F.xxhash64("node", F.pmod(F.xxhash64("node", "doc"), parts)), "doc"))
        level = branched.join(F.broadcast(full), F.col("parent") == F.col("full"), "left_anti").select("node", "doc", "tree", "n")
        nodes, depth = nodes.union(level.filter(F.col("n") <= NODE_ROWS).select("node", "doc")), depth + 1
    return nodes, crowded


def similar_pairs(sketches: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare all rows; pairs that may reach the threshold, with estimated similarity."""
    wanted, rough = SIMILARITY / 100, 48
    doubt = lambda n: DOUBT * np.sqrt(wanted * (1 - wanted) / n)
    firsts, seconds = [], []
    step = max(1, 4_000_000 // (len(sizes) * rough))
    for i in range(0, len(sizes), step):
        same = (sketches[i:i + step, None, :rough] == sketches[None, i:, :rough]).mean(axis=2)
        a, b = np.nonzero(same >= wanted - doubt(rough) - 0.05)
        firsts.append(a[b > a] + i)
        seconds.append(b[b > a] + i)
    a, b = np.concatenate(firsts), np.concatenate(seconds)
    fits = np.minimum(sizes[a], sizes[b]) * 100 >= SIMILARITY * np.maximum(sizes[a], sizes[b])
    a, b = a[fits], b[fits]
    alike = np.concatenate([np.zeros(0)] + [(sketches[a[i:i + 8192]] == sketches[b[i:i + 8192]]).mean(axis=1)
                                            for i in range(0, len(a), 8192)])
    near = alike >= wanted - doubt(SKETCH)
    return a[near], b[near], alike[near]


def forests(n: int, a: np.ndarray, b: np.ndarray, alike: np.ndarray) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs that join what the pairs given join, the likeliest first.  Pairs that are in doubt
    get others beside them that would do the same.  Second: the pairs in doubt that are left."""
    order = np.argsort(-alike, kind="stable")
    sure = SIMILARITY / 100 + DOUBT * np.sqrt(SIMILARITY * (100 - SIMILARITY) / SKETCH) / 100
    pairs, chosen = list(zip(a[order].tolist(), b[order].tolist())), []
    n_sure = int((alike >= sure).sum())
    root = list(range(n))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def grow(some: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        used, left = [], []
        for pair in some:
            x, y = top(pair[0]), top(pair[1])
            if x == y:
                left.append(pair)
            else:
                root[max(x, y)] = min(x, y)
                used.append(pair)
        return used, left

    chosen += grow(pairs[:n_sure])[0]
    settled, left = [top(i) for i in range(n)], pairs[n_sure:]
    left = [(x, y) for x, y in left if settled[x] != settled[y]]
    for _ in range(FORESTS):
        root = settled.copy()
        used, left = grow(left)
        chosen += used
        if not left:
            break
    return chosen, left


def _whole_nodes(batches) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole nodes and where each node begins and the last ends; a node's rows follow each other."""
    def cut(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        node = table.column(0).to_numpy()
        return table, np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))

    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table])
        node = table.column(0).to_numpy()
        last = int(np.searchsorted(node, node[-1])) if len(node) else 0
        if last:
            yield cut(table.slice(0, last))
        waiting = table.slice(last)
    if waiting is not None and len(waiting):
        yield cut(waiting)


def _sketches(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(ta.column_bytes(column.combine_chunks())[0], np.uint16).reshape(-1, SKETCH)


def _compare(batches) -> Iterator[pa.RecordBatch]:
    """Candidate pairs ``a``, ``b`` of each node and, with no ``b``, the documents ``a`` of a ``node``
    that have further pairs in doubt."""
    for table, cuts in _whole_nodes(batches):
        doc, sizes, sketches = table.column(1).to_numpy(), table.column(2).to_numpy(), _sketches(table.column(3))
        out, doubtful = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
        for i, j in zip(cuts[:-1], cuts[1:]):
            a, b, alike = similar_pairs(sketches[i:j], sizes[i:j])
            if len(a):
                chosen, left = forests(j - i, a, b, alike)
                out.append(doc[i:j][np.array(chosen)])
                doubtful.append(i + np.unique(np.array(left, np.int64)))
        found_pairs, doubtful = np.unique(np.sort(np.concatenate(out), axis=1), axis=0), np.concatenate(doubtful)
        none = lambda n: pa.nulls(n, pa.int64())
        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([none(len(found_pairs)), pa.array(table.column(0).to_numpy()[doubtful])]),
            pa.array(np.concatenate([found_pairs[:, 0], doc[doubtful]])),
            pa.concat_arrays([pa.array(found_pairs[:, 1]), none(len(doubtful))])], names=["node", "a", "b"])


def _alike(one: np.ndarray, two: np.ndarray) -> bool:
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= SIMILARITY * (len(one) + len(two) - both)


def settle(cluster: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, texts: pa.ChunkedArray) -> list[tuple[int, int]]:
    """Links, confirmed on full sets, that join all clusters of the rows that similar pairs join."""
    _, cluster, members = np.unique(cluster, return_inverse=True, return_counts=True)
    # The largest cluster comes last: its rows needn't be compared with each other.
    order = np.lexsort((cluster, members[cluster]))
    cluster, sizes, by_function = cluster[order], sizes[order], np.ascontiguousarray(sketches[order].T)
    least = (SIMILARITY / 100 - DOUBT * np.sqrt(SIMILARITY * (100 - SIMILARITY) / SKETCH) / 100) * SKETCH
    sets, links, step = {}, [], 128

    def own(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = next(shingle_sets(texts.slice(order[i], 1).combine_chunks()))
        return sets[i]

    for i in range(0, len(order) - int(members.max()), step):
        same = np.zeros((len(order[i:i + step]), len(order) - i), np.uint16)
        for k in range(0, SKETCH, 128):
            some = np.zeros(same.shape, np.uint8)
            for values in by_function[k:k + 128]:
                some += (values[i:i + step, None] == values[None, i:]).view(np.uint8)
            same += some
        a, b = np.nonzero((same >= least) & (cluster[i:i + step, None] != cluster[None, i:]))
        likely = np.argsort(-same[a, b].astype(np.int64), kind="stable")
        a, b = a[likely] + i, b[likely] + i
        fits = (a < b) & (np.minimum(sizes[a], sizes[b]) * 100 >= SIMILARITY * np.maximum(sizes[a], sizes[b]))
        a, b = a[fits], b[fits]
        while len(a):
            for x, y in zip(a[:1000].tolist(), b[:1000].tolist()):
                if cluster[x] != cluster[y] and _alike(own(x), own(y)):
                    cluster[cluster == cluster[x]] = cluster[y]
                    links.append((order[x], order[y]))
            a, b = a[1000:], b[1000:]
            apart = cluster[a] != cluster[b]
            a, b = a[apart], b[apart]
    return links


def _settle(batches) -> Iterator[pa.RecordBatch]:
    for table, cuts in _whole_nodes(batches):
        doc, sizes, cluster = (table.column(i).to_numpy() for i in (1, 2, 4))
        sketches, out = _sketches(table.column(3)), [np.zeros((0, 2), np.int64)]
        for i, j in zip(cuts[:-1], cuts[1:]):
            links = settle(cluster[i:j], sizes[i:j], sketches[i:j], table.column(5).slice(i, j - i))
            out.append(doc[i:j][np.array(links, np.int64).reshape(-1, 2)])
        links = np.concatenate(out)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def _confirm(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [_alike(one, two) for one, two in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)))]
        yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))


def settle_open(waiting: DataFrame, clusters: DataFrame, own: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that are still missing between documents of the ``waiting`` nodes (``node``, ``doc``).

    Only documents outside a node's largest cluster have something to find.  Cut into blocks, they
    meet each part of the largest cluster and each other; that cluster never meets itself, so a large
    group with a few documents apart is sent once."""
    known = clusters.select(F.col("node").alias("doc"), "component")
    waiting = waiting.join(known, "doc", "left").select("node", "doc", F.coalesce("component", "doc").alias("cluster")).checkpoint()
    blocks = lambda n: F.ceil(n / NODE_ROWS)
    open_nodes = waiting.groupBy("node", "cluster").agg(F.count("*").alias("n")).groupBy("node").agg(
        F.max(F.struct("n", "cluster")).alias("largest"), F.sum("n").alias("n")).filter("n > largest.n").select(
        "node", F.col("largest.cluster").alias("largest"), blocks(F.col("largest.n")).alias("parts"),
        blocks(F.col("n") - F.col("largest.n")).alias("blocks")).checkpoint()
    inside, place = F.col("cluster") == F.col("largest"), F.xxhash64("doc", "node")
    block, upto = F.pmod(place, "blocks"), lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    task = lambda kind, one, two: F.xxhash64("node", F.lit(kind), one, two)
    with_largest = F.when(inside, F.transform(upto("blocks"), lambda i: task("largest", i, F.pmod(place, "parts")))).otherwise(
        F.transform(upto("parts"), lambda i: task("largest", block, i)))
    with_others = F.when(inside, F.array().cast("array<long>")).otherwise(F.transform(
        F.filter(upto("blocks"), lambda i: i != block), lambda i: task("others", F.least(block, i), F.greatest(block, i))))
    met = waiting.join(open_nodes, "node").select(F.explode(F.concat(with_largest, with_others)).alias("node"), "doc", "cluster")
    rows = met.join(own.select("doc", "n_shingles", "sketch"), "doc").join(docs, F.col("doc") == F.col("doc_id")).select(
        "node", "doc", "n_shingles", "sketch", "cluster", "text")
    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(_settle, "a long, b long")


def link_similar(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents and the groups that similar pairs link them to.

    First: ``doc_id``, ``n_shingles`` and ``doc``, the smallest id among documents with the same
    shingles (documents without any, as null and empty texts, have none and no links).  Second: ``node``,
    such an id that has links, and ``component``, the smallest that they lead to.  Links are confirmed
    on full sets and connect all that similar pairs connect.
    Rows that repeat an id should have the same text.
    """
    docs = docs.select("doc_id", "text")
    rows = found(map_texts(docs, "n_shingles long, set_id binary, tokens array<long>, sketch binary", _sketch), "doc_id").checkpoint()
    full = rows.filter("n_shingles > 0 and doc_id is not null")
    sets = full.groupBy("set_id").agg(F.min("doc_id").alias("doc"))
    members = full.select("doc_id", "set_id").join(sets, "set_id").select("doc_id", "doc").checkpoint()
    own = rows.join(members.filter("doc = doc_id").select("doc").distinct(), F.col("doc_id") == F.col("doc")).select(
        "doc", "n_shingles", "tokens", "sketch")
    nodes, crowded = tree_nodes(own)
    nodes = nodes.join(own.select("doc", "n_shingles", "sketch"), "doc").select("node", "doc", "n_shingles", "sketch")
    compared = nodes.repartition("node").sortWithinPartitions("node").mapInArrow(_compare, "node long, a long, b long").checkpoint()
    pairs = compared.filter("b is not null").select("a", "b").distinct().checkpoint()
    waiting = compared.filter("b is null").select("node", F.col("a").alias("doc"))
    waiting = waiting if crowded is None else waiting.union(crowded.select("node", "doc"))
    first = pairs.join(docs, F.col("a") == F.col("doc_id")).select("a", "b", F.col("text").alias("one"))
    both = first.join(docs, F.col("b") == F.col("doc_id")).select("a", "b", "one", F.col("text").alias("two"))
    clusters = components(both.mapInArrow(_confirm, "a long, b long"))
    if not waiting.isEmpty():
        late = settle_open(waiting, clusters, own, docs).checkpoint()
        if not late.isEmpty():
            clusters = components(clusters.select(F.col("node").alias("a"), F.col("component").alias("b")).union(late))
    return rows.select("doc_id", "n_shingles").join(members, "doc_id", "left"), clusters


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """For each document the size of its set and the smallest id that links lead to; the document with
    that id stays for all."""
    rows, clusters = link_similar(docs)
    joined = rows.join(clusters, F.col("doc") == F.col("node"), "left").withColumn(
        "component_id", F.coalesce("component", "doc", "doc_id"))
    return joined.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
