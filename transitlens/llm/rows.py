"""Passing documents through functions on whole Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: The fold of documents that no training sees.
HELD_OUT = 2


def free_name(taken: Iterable[str], wish: str) -> str:
    """``wish``, with underscores added until no taken column has that name."""
    taken = {name.lower() for name in taken}
    while wish.lower() in taken:
        wish += "_"
    return wish


def map_texts(docs: DataFrame, schema: str, function: Callable[[pa.Array], dict[str, pa.Array]],
              keep: Sequence[str] = ("doc_id",), column: str = "text") -> DataFrame:
    """The ``keep`` columns and a last one, a struct of what ``function`` makes
    of each text.  ``function`` gets a batch's texts as an Arrow array and
    returns an array for each field of ``schema``."""
    name = free_name(keep, "found")
    fields = T._parse_datatype_string(schema)
    given = docs.select(*keep, *([] if column in keep else [F.col(column).cast("string").alias(column)]))
    at = given.columns.index(column)
    out = T.StructType([given.schema[c] for c in keep] + [T.StructField(name, fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(batch.column(at))
            found = pa.StructArray.from_arrays([made[f] for f in fields.names], names=fields.names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], found], names=out.names)

    return given.mapInArrow(run, out)


def found(df: DataFrame, *first: str | Column) -> DataFrame:
    """The ``first`` columns and, spread out, the struct that ``map_texts`` made."""
    return df.select(*first, f"{df.columns[-1]}.*")


def fold(doc_id: Column, folds: int = 4) -> Column:
    """The fold of a document, from 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def fingerprint(text: Column) -> Column:
    """Tells rows that share a ``doc_id`` apart by their text."""
    return F.xxhash64(text, F.length(text))
