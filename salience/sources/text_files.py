"""Reading plain-text files one line per row.

``spark.read.text`` splits lines at LF, CRLF or CR, adds no row for a final
line end, drops a leading byte-order mark, skips names starting with '_' or
'.', and decompresses ``.gz`` files. A line's position comes from the file
path, the start of its split, and the row's order inside the split, so large
files are read by many tasks and never funnelled through one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_rows(spark: SparkSession, path: str) -> DataFrame:
    """``(file, block_start, scan_row, value)``; scan_row orders lines in a split."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("scan_row"),
        F.col("value"),
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``line_no``, from 0 in each split, and ``before``: the lines of all earlier splits.

    The scan ids of a split follow each other, so a line's number is its
    distance from the first one, and no line has to be sorted.
    """
    splits = rows.groupBy("file", "block_start").agg(
        F.min("scan_row").alias("first_row"), F.count(F.lit(1)).alias("n")
    )
    # One row per split of the input, not per line.
    earlier = Window.orderBy("file", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return rows.join(splits, ["file", "block_start"]).withColumn("line_no", F.col("scan_row") - F.col("first_row"))


def read_sentences(spark: SparkSession, path: str) -> DataFrame:
    """``(file, block_start, line_no, sentence)``: one row per line, blank lines kept.

    ``line_no`` counts from 0 within each split of a file; sorting by
    ``(file, block_start, line_no)`` always gives file order.
    """
    return _numbered(read_text_rows(spark, path)).select(
        "file", "block_start", F.col("line_no").cast("int").alias("line_no"), F.col("value").alias("sentence")
    )


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` over the concatenation of the files in name order."""
    return _numbered(read_text_rows(spark, path)).select(
        (F.col("before") + F.col("line_no")).alias("line_no"), F.col("value").alias("line")
    )
