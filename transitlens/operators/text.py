"""Text jobs: comma-delimited staff records and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.values import INTEGER_TEXT, integer_text_to_long

DEFAULT_DEPT = "Doctor"
DEFAULT_MIN_SALARY = 40000


def parse_delimited(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Split ``name,dept,salary`` lines on every comma (no quoting).

    name and dept are kept exactly; salary is an optionally signed whole
    number within 64 bits after trimming white space; fields past the third
    are ignored.  Columns other than ``value`` (such as ``line_no``) are
    carried through.  Lenient mode gives NULL for a missing field or a bad
    salary; strict mode fails the job on such a line.
    """
    parts = F.split(F.col("value"), ",", -1)
    salary_text = F.get(parts, 2)
    salary = integer_text_to_long(salary_text)
    if strict:
        bad = (F.size(parts) < 3) | ~F.coalesce(salary_text.rlike(INTEGER_TEXT), F.lit(False)) | salary.isNull()
        salary = F.when(bad, F.raise_error(F.concat(F.lit("malformed staff line: "), F.col("value")))).otherwise(
            salary
        ).cast("bigint")
    keep = [c for c in lines.columns if c != "value"]
    return lines.select(
        *keep,
        F.get(parts, 0).alias("name"),
        F.get(parts, 1).alias("dept"),
        salary.alias("salary"),
    )


def employee_filter(parsed: DataFrame, dept: str = DEFAULT_DEPT, min_salary: int = DEFAULT_MIN_SALARY) -> DataFrame:
    """Parsed staff rows of department ``dept`` (exact) with salary strictly
    above ``min_salary``."""
    return parsed.where((F.col("dept") == F.lit(dept)) & (F.col("salary") > F.lit(min_salary)))


def employee_names(parsed: DataFrame, dept: str = DEFAULT_DEPT, min_salary: int = DEFAULT_MIN_SALARY) -> DataFrame:
    """Names of the qualifying staff rows, repeats kept."""
    return employee_filter(parsed, dept, min_salary).select("name")


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: every piece between single spaces, empty pieces
    included; case, tabs and punctuation are kept."""
    return lines.select(F.explode(F.split(F.col("value"), " ", -1)).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every token.  Counting is combined map-side, so very
    frequent tokens cost one partial row per task."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_sorted(lines: DataFrame) -> DataFrame:
    """Token counts ordered by token, by code point."""
    return word_count(lines).orderBy("word")


def top_words(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent tokens, ties by token, ranked 1..n."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_count(lines).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "word", "count")
