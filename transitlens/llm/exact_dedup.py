"""Exact duplicates, found through an index of cuckoo filters.

Two texts are copies when they are equal but for white space.  The index deals the
digests of texts to buckets and keeps, for each bucket, the stored keys and a cuckoo
filter over them.  A digest that the filter doesn't know is new and needs no look at
the stored keys; a hit is checked against them.  Digests can be taken out again, and
a filter that overflows is built anew, twice as large, from the stored keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 4
MAX_KICKS = 200
#: Rows of digests that a bucket is meant for.
BUCKET_ROWS = 200_000


class CuckooFilter:
    """Fingerprints of 64-bit keys, each in one of two places of four slots."""

    def __init__(self, places: int = 64) -> None:
        self.table = [[] for _ in range(places)]
        self.size = 0

    def _find(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 44 & 0xFFFFF) + 1
        first = key & (len(self.table) - 1)
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return (place ^ (mark * 0x5BD1E995)) & (len(self.table) - 1)

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._find(key)
        return mark in self.table[first] or mark in self.table[second]

    def add(self, key: int) -> bool:
        """False if there was no room; the filter then misses one of its keys
        and must be built anew."""
        mark, place, second = self._find(key)
        if len(self.table[second]) < len(self.table[place]):
            place = second
        for kick in range(MAX_KICKS):
            slots = self.table[place]
            if len(slots) < SLOTS:
                slots.append(mark)
                self.size += 1
                return True
            slots[kick % SLOTS], mark = mark, slots[kick % SLOTS]
            place = self._other(place, mark)
        return False

    def remove(self, key: int) -> None:
        mark, first, second = self._find(key)
        self.table[first if mark in self.table[first] else second].remove(mark)
        self.size -= 1


class Index:
    """Live digests of one bucket with a value each."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.stored: dict[bytes, list] = {}

    @staticmethod
    def _key(digest: bytes) -> int:
        return int.from_bytes(digest[8:16], "little")

    def get(self, digest: bytes) -> list | None:
        return self.stored.get(digest) if self._key(digest) in self.filter else None

    def insert(self, digest: bytes, value: list) -> None:
        """Add a digest that isn't live."""
        self.stored[digest] = value
        if not self.filter.add(self._key(digest)):
            self._resize()

    def delete(self, digest: bytes) -> None:
        """Take out a digest if it is live."""
        if self.get(digest) is not None:
            self.filter.remove(self._key(digest))
            del self.stored[digest]

    def _resize(self) -> None:
        places = len(self.filter.table)
        while True:
            places *= 2
            self.filter = CuckooFilter(places)
            if all(self.filter.add(self._key(d)) for d in self.stored):
                return


def normalised(text: Column) -> Column:
    """The text without white space; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r ", "")


def digests(docs: DataFrame) -> DataFrame:
    """For each document its ``digest``, its length in code points and its id."""
    return docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256)).alias("digest"),
                       F.length(F.coalesce("text", F.lit(""))).cast("long").alias("length"))


GROUPS = "digest binary, n long, length long, keep_id long"


def _better(length: int, doc_id: int | None, than: list) -> bool:
    """Whether a row stays rather than the one in ``than``: longer, then the smaller id; null is last."""
    last = lambda i: (i is None, i or 0)
    return length > than[1] or length == than[1] and last(doc_id) < last(than[2])


def _fold(batches: Iterable[pa.RecordBatch], early: bool) -> Iterator[pa.RecordBatch]:
    """Put rows of equal digest together through an index: their number and the row that
    stays.  ``early``: the groups need not be whole, so a full index is passed on."""
    index = Index()
    for batch in batches:
        for digest, n, length, doc_id in zip(*(c.to_pylist() for c in batch.columns)):
            known = index.get(digest)
            if known is None:
                index.insert(digest, [n, length, doc_id])
                continue
            known[0] += n
            if _better(length, doc_id, known):
                known[1:] = length, doc_id
        if early and len(index.stored) > BUCKET_ROWS:
            yield from _groups(index)
            index = Index()
    yield from _groups(index)


def _groups(index: Index) -> Iterator[pa.RecordBatch]:
    rows = list(index.stored.items())
    for i in range(0, len(rows), 10_000):
        part = rows[i:i + 10_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([d for d, _ in part], pa.binary()), *(pa.array([v[k] for _, v in part], pa.int64()) for k in range(3))],
            names=["digest", "n", "length", "keep_id"])


def copy_groups(rows: DataFrame) -> DataFrame:
    """Groups of equal ``digest``: ``n`` rows, and the ``length`` and ``keep_id`` of the
    one that stays.  Each task first joins its own copies, so a text with any number of
    them sends a row per task; then each bucket's index joins what the tasks found."""
    buckets = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // BUCKET_ROWS))
    own = rows.select("digest", F.lit(1).cast("long").alias("n"), "length", "doc_id")
    return (own.mapInArrow(partial(_fold, early=True), GROUPS).repartition(buckets, "digest")
            .mapInArrow(partial(_fold, early=False), GROUPS))


def mark_copies(docs: DataFrame) -> DataFrame:
    """For each document, dropped ones too, the row of its group that stays, the
    group's size, and whether it is the one.

    The longest original text stays, of those the smallest id.  Null and empty texts, and
    those of white space alone, are copies of each other.  Rows that repeat an id
    count each; if such a one stays, so do all rows with its id and length.
    """
    rows = digests(docs).checkpoint()
    groups = copy_groups(rows).select("digest", "n", F.col("length").alias("kept_length"), "keep_id")
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", F.col("n").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("kept_length"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
