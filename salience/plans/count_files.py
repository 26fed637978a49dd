"""Jobs over saved count files, stored one raw line per row (``count_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salience.plans.workspace import fresh_dir
from salience.sources.count_files import bad_count_lines, load_count_lines
from salience.sources.tables import read_table


def _count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_lines", ["entry_id", "path", "line_no", "raw"])


def load_count_files_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved count file as a word-count table, malformed lines skipped."""
    return load_count_lines(_count_lines(spark, tables_dir), "skip").select("path", "word", "cnt")


def load_count_files_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved count file as the original loader reads it: up to its first malformed line."""
    return load_count_lines(_count_lines(spark, tables_dir), "stop").select("path", "word", "cnt")


def quarantine_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every malformed count line with its reason to a quarantine table, and read it."""
    bad = bad_count_lines(_count_lines(spark, tables_dir)).select(
        "entry_id", "path", "line_no", "raw", "reason"
    )
    out = fresh_dir(spark, "count-quarantine")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
