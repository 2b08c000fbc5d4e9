"""Plain text folders: one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Replace the folder at ``path`` with one line per row of ``column``."""
    df.select(column).write.mode("overwrite").text(path, lineSep="\n")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (column ``value``) per line of every file in the folder; only a
    line feed ends a line, so a carriage return stays in its value."""
    return spark.read.text(path, lineSep="\n")
