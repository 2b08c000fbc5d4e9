"""What a session needs before its tasks can run this package's functions."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import transitlens
from transitlens.plans.workspace import ensure_checkpoint_root

_shipped: set[str] = set()


def prepare(spark: SparkSession) -> None:
    """Send the package to the executors, once for each application, and make
    the shared checkpoint folder known to the session."""
    ensure_checkpoint_root(spark)
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    top = Path(transitlens.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="transitlens-")) / "transitlens.zip"
    with zipfile.ZipFile(archive, "w") as package:
        for path in top.rglob("*.py"):
            package.write(path, path.relative_to(top.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)
