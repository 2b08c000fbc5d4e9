"""Scans of the landed input tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from transitlens import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the landed tables (``feed_polls``, ``api_responses``,
    ``gps_pings``, ``employee_lines``, ``notice_lines``) from Parquet.

    The schema is declared, never inferred, so filters and column pruning
    reach the Parquet scan and the column types do not drift.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_polls")


def read_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def read_gps(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gps_pings")


def read_employee_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employee_lines")


def read_notice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "notice_lines")
