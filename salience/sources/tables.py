"""Loading the Parquet tables the jobs read.

Each table lives at ``<tables_dir>/<name>.parquet``. Only the requested
columns are read, so Parquet column pruning applies at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a narrow scan over the cluster's cores.

    A small Parquet file with one row group is read by a single task, which
    would then tokenize every text alone. When the scan has fewer partitions
    than the cluster has cores, the rows are spread first; a large input
    already has enough splits and is left untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    spread_rows: bool = True,
) -> DataFrame:
    """Read one table, keeping ``columns`` only (all when None)."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    return spread(df) if spread_rows else df
