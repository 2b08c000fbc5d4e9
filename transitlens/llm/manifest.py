"""A hash tree over a data set, by which any document can be checked alone.

Each document is a leaf, a digest of its fields.  The leaves of a language, in order of their ids,
are hashed together by twos until one is left, and so are then the languages.  The last digest, the
root, stands for the whole data set: with the siblings on the way up, whoever knows the root can
tell whether a document is still as it was.

A parent's hash reads its children one after another.  The tree keeps a copy of the hash's state
before each child, so a changed child needs no new start: its parent resumes that state with the new
digest and reads only what follows on the right.

Trees are built in storeys.  Blocks of neighbouring nodes are hashed in parallel up to one node
each, which are the nodes of the next storey.  Afterwards each block learns the way from its own top
to the root, and folds its nodes up that way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Children of a node, and levels of a storey.
SLOTS, STOREY = 2, 12

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    """The SHA-256 of all parts together, as lower-case hex."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class Tree:
    """``levels`` of digests over ``nodes``, with the state of each parent's hash before each child."""

    def __init__(self, nodes: list[str], levels: int) -> None:
        self.levels, self.states = [nodes], []
        for _ in range(levels):
            parents, states = [], []
            for at in range(0, len(self.levels[-1]), SLOTS):
                state = hashlib.sha256()
                for child in self.levels[-1][at:at + SLOTS]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.levels.append(parents)
            self.states.append(states)

    def siblings(self, at: int) -> tuple[list[str], list[str]]:
        """What stands left and right of node ``at`` and of its parents below the same parent, joined by level."""
        left, right = [], []
        for nodes in self.levels[:-1]:
            first = at - at % SLOTS
            left.append("".join(nodes[first:at]))
            right.append("".join(nodes[at + 1:first + SLOTS]))
            at //= SLOTS
        return left, right

    def fold(self, at: int, node: str) -> str:
        """The top digest if node ``at`` were ``node``."""
        for nodes, states in zip(self.levels, self.states):
            state = states[at].copy()
            state.update("".join([node, *nodes[at + 1:at - at % SLOTS + SLOTS]]).encode())
            node, at = state.hexdigest(), at // SLOTS
        return node


def _height(size: int) -> int:
    levels = 0
    while size > 1:
        size, levels = -(-size // SLOTS), levels + 1
    return levels


def _block_tree(block: pa.Table, storey: int) -> tuple[pa.Table, Tree]:
    """A block's rows in order, and its tree: as high as the storey, or as the whole tree if that is lower."""
    block = block.sort_by("place")
    return block, Tree(block["node"].to_pylist(), min(storey, _height(block["size"][0].as_py())))


def _to_top(storey: int) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        block, tree = _block_tree(block, storey)
        size = -(-block["size"][0].as_py() // SLOTS ** storey)
        return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "size": [size], "node": tree.levels[-1]})

    return run


def _ways(storey: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each node of a block, the siblings on its way to the root, given those of the block's top."""
    def run(block: pa.Table, above: pa.Table) -> pa.Table:
        block, tree = _block_tree(block, storey)
        ways = [tree.siblings(at) for at in range(len(block))]
        left, right = above["left"][0].as_py(), above["right"][0].as_py()
        sides = pa.list_(pa.string())
        return pa.table({"tree": block["tree"], "block": block["place"], "left": pa.array([own + left for own, _ in ways], sides),
                         "right": pa.array([own + right for _, own in ways], sides),
                         "subroot": pa.repeat(above["subroot"][0], len(block))})

    return run


def _fold(storey: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each leaf of a block, the digest of its siblings up to the root, and the root that its ``now`` gives."""
    def run(block: pa.Table, above: pa.Table) -> pa.Table:
        block, tree = _block_tree(block, storey)
        left, right = above["left"][0].as_py(), above["right"][0].as_py()
        rest, proofs, roots = [s for pair in zip(left, right) for s in pair], [], []
        # All leaves share the parents above the block's top, so their states are kept too.
        states = [hashlib.sha256(own.encode()) for own in left]
        for at, node in enumerate(block["now"].to_pylist()):
            proofs.append(digest(*(s for pair in zip(*tree.siblings(at)) for s in pair), *rest))
            node = tree.fold(at, node)
            for before, after in zip(states, right):
                state = before.copy()
                state.update((node + after).encode())
                node = state.hexdigest()
            roots.append(node)
        return pa.table({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": pa.repeat(above["subroot"][0], len(block)),
                         "proof_sha256": proofs, "folded_root": roots})

    return run


def _blocks(nodes: DataFrame, storey: int):
    return nodes.withColumn("block", F.expr(f"place div {SLOTS ** storey}")).groupBy("tree", "block")


def climb(nodes: DataFrame, storey: int = STOREY) -> list[DataFrame]:
    """The storeys above ``nodes`` (``tree``, ``place`` from 0, ``size`` of the tree, ``node``); the last has
    one node for each tree."""
    storeys = [nodes]
    while len(storeys) == 1 or not storeys[-1].filter("size > 1").isEmpty():
        below = storeys[-1].select("tree", "place", "size", "node")
        storeys.append(_blocks(below, storey).applyInArrow(_to_top(storey), "tree string, place long, size long, node string").checkpoint())
    return storeys


WAY = "tree string, block long, left array<string>, right array<string>, subroot string"


def descend(storeys: list[DataFrame], ways: DataFrame, storey: int = STOREY) -> DataFrame:
    """The ways to the root (``tree``, ``block``, ``left`` and ``right`` siblings by level) of the first storey's
    nodes, given those of the last one's, whose ``subroot`` they keep."""
    for nodes in reversed(storeys[:-1]):
        ways = _blocks(nodes.select("tree", "place", "size", "node"), storey).cogroup(ways.groupBy("tree", "block")).applyInArrow(_ways(storey), WAY)
    return ways


def leaf(**changed: Column) -> Column:
    """Digest of a document's fields, some of them ``changed``: each as its length in bytes and its value."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)).cast("binary"), 256)


def in_order(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree (``place``) by id, and add the tree's ``size``.

    Rows are sorted over all tasks; only the number of each tree's rows in each task is summed up.
    """
    # Written first, as the bounds of a sort by range need a pass of their own.
    order = [F.asc("tree"), F.asc_nulls_first("doc_id"), F.asc("node")]
    rows = leaves.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    row = F.monotonically_increasing_id()
    rows = rows.withColumn("task", F.shiftright(row, 33)).withColumn("row", row.bitwiseAND((1 << 33) - 1))
    tasks = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(W.partitionBy("tree").orderBy("task")) - F.col("n") - F.col("first")
    tasks = tasks.select("tree", "task", before.alias("before"), F.sum("n").over(W.partitionBy("tree")).alias("size"))
    return rows.join(tasks, ["tree", "task"]).withColumn("place", F.col("row") + F.col("before")).drop("task", "row", "before")


def verify(docs: DataFrame, now: Column, storey: int = STOREY) -> DataFrame:
    """Build the tree of ``docs`` and check against it the leaves that they have by ``now``.

    Returns for each row ``doc_id``, its ``leaf``, its language's ``subroot``, the ``root``, the digest of the
    siblings between them (``proof_sha256``), the root that ``now`` leads to, and whether it is the same.

    Null and empty values have different digests.  Null is the first language and the first id; rows that share
    an id are ordered by their leaves, and rows repeated whole are leaves of their own.  Columns other than
    ``FIELDS`` are ignored, and an empty table gives no rows.
    """
    # Languages are trees named so that null comes before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = in_order(docs.select(tree.alias("tree"), "doc_id", leaf().alias("node"), now.alias("now"))).checkpoint()
    storeys = climb(leaves, storey)
    # One row for each language.
    languages = storeys[-1].select(F.lit("").alias("tree"), (F.row_number().over(W.orderBy("tree")) - 1).cast("long").alias("place"),
                                   F.count("*").over(W.partitionBy()).alias("size"), "node", F.col("tree").alias("language")).checkpoint()
    top = climb(languages, storey)
    nothing = F.array().cast("array<string>")
    ways = descend(top, top[-1].select("tree", F.col("place").alias("block"), nothing.alias("left"), nothing.alias("right"),
                                       F.lit(None).cast("string").alias("subroot")), storey)
    ways = ways.drop("subroot").join(languages.select(F.col("place").alias("block"), "language", "node"), "block").select(
        F.col("language").alias("tree"), F.lit(0).cast("long").alias("block"), "left", "right", F.col("node").alias("subroot"))
    ways = descend(storeys[1:], ways, storey)
    folded = _blocks(leaves, storey).cogroup(ways.groupBy("tree", "block")).applyInArrow(
        _fold(storey), "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    return folded.withColumn("root", top[-1].agg(F.max("node")).scalar()).select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                                             (F.col("folded_root") == F.col("root")).alias("verified"))


def manifest_report(docs: DataFrame) -> DataFrame:
    """Whether the tree of ``docs`` notices a wrong ``n_chars``: about one document in seven, chosen by a hash of
    its id, is checked as if it were one longer.  A null ``n_chars`` stays null."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return verify(docs, F.when(tampered & F.col("n_chars").isNotNull(), leaf(n_chars=F.col("n_chars") + 1)).otherwise(leaf()))
