"""Text jobs: the staff export round trip and the word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import text
from transitlens.sources.text_io import read_text_lines, write_text_lines


def employee_text_job(
    spark: SparkSession,
    lines: DataFrame,
    text_dir: str,
    strict: bool = False,
    dept: str = text.DEFAULT_DEPT,
    min_salary: int = text.DEFAULT_MIN_SALARY,
) -> DataFrame:
    """Save the staff lines as a text folder (replacing it), read the folder
    back, parse each line and return the names of staff in ``dept`` earning
    more than ``min_salary``.  Strict parsing fails on a malformed line."""
    write_text_lines(lines, "value", text_dir)
    loaded = read_text_lines(spark, text_dir)
    return text.employee_names(text.parse_delimited(loaded, strict=strict), dept, min_salary)


def word_count_job(lines: DataFrame) -> DataFrame:
    """Count every space-separated token of the lines, in token order."""
    return text.word_count_sorted(lines)
