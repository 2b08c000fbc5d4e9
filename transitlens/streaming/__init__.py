"""Structured Streaming jobs over landed files.

Every job reads a folder where files land atomically (write elsewhere,
then move into place), with a declared schema, keeps its progress in a
checkpoint folder and writes replay-safe outputs: a micro-batch that runs
again after a failure rewrites exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

#: Landed files that a micro-batch takes at most, so that a first run over a
#: backlog goes through it in bounded steps.
FILES_PER_BATCH = 100


def apply_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """``trigger`` as accepted by ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "30 seconds"}``; the default processes everything
    that has landed and stops."""
    return writer.trigger(**(trigger or {"availableNow": True}))
