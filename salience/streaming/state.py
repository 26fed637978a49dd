"""Replay-safe tables kept by streaming jobs between micro-batches.

Each micro-batch of a ``foreachBatch`` sink gets a batch id that Spark
replays unchanged after a failure or a restart from the checkpoint. Every
table written here is keyed by that id and overwritten on replay:

* a *versioned* table keeps one immutable version per batch; batch K reads
  version K-1 and writes version K, so replaying K recomputes the same rows;
* a *partition log* appends rows under ``batch=<K>`` partitions, written with
  dynamic partition overwrite, so replaying K replaces exactly its own rows;
* a *table of changes* appends what each batch changes and now and then merges
  it (sums of differences, or the newest rows of a key), so a batch doesn't
  write the whole table.

Folders are created and listed through the Hadoop FileSystem API, so the
same code runs on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def version_path(base: str, batch_id: int) -> str:
    return f"{base}/v={batch_id:012d}"


def read_version(spark: SparkSession, base: str, batch_id: int, schema: StructType) -> DataFrame:
    """Version ``batch_id`` of a versioned table; empty before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(base, batch_id))


def write_version(df: DataFrame, base: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(base, batch_id))


def latest_version(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """The newest complete version (empty when none was written)."""
    done = [
        n for n in subfolders(spark, base)
        if n.startswith("v=") and path_exists(spark, f"{base}/{n}/_SUCCESS")
    ]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/{done[-1]}")


def append_batch(df: DataFrame, base: str, partitions: Sequence[str] = ()) -> None:
    """Write rows of one batch (``df`` has a ``batch`` column) idempotently.

    Rows of one partition are brought together first, or every task would write a
    file for every partition. Spark splits partitions that are too large for one task.
    """
    if partitions:
        df = df.hint("rebalance", *partitions)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch")
        .parquet(base)
    )


def read_log(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """All rows of a partition log (empty when nothing was written)."""
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(base)


Merge = Callable[[DataFrame], DataFrame]


def append_changes(
    df: DataFrame, base: str, schema: StructType, merge: Merge, batch_id: int, merge_every: int = 16
) -> None:
    """Append the rows of batch ``batch_id`` to a table whose state is ``merge`` of all its rows.

    Every ``merge_every`` batches the table is merged into one version, which
    later reads start from. Merging merged rows again must change nothing.
    """
    append_batch(df.select(*schema.fieldNames()).withColumn("batch", F.lit(batch_id).cast("bigint")), f"{base}/changes")
    if batch_id % merge_every == merge_every - 1:
        write_version(read_merged(df.sparkSession, base, schema, merge, batch_id), f"{base}/merged", batch_id)


def read_merged(spark: SparkSession, base: str, schema: StructType, merge: Merge, upto: int | None = None) -> DataFrame:
    """The state of such a table after batch ``upto`` (the last one when None)."""
    merged = [int(n[2:]) for n in subfolders(spark, f"{base}/merged") if path_exists(spark, f"{base}/merged/{n}/_SUCCESS")]
    start = max((b for b in merged if upto is None or b < upto), default=-1)
    changes = read_log(spark, f"{base}/changes", StructType([*schema.fields, StructField("batch", LongType())]))
    changes = changes.filter(F.col("batch") > start)
    if upto is not None:
        changes = changes.filter(F.col("batch") <= upto)
    return merge(read_version(spark, f"{base}/merged", start, schema).unionByName(changes.drop("batch")))


def _summed(schema: StructType, value: str) -> Merge:
    keys = [c for c in schema.fieldNames() if c != value]
    return lambda rows: rows.groupBy(*keys).agg(F.sum(value).alias(value)).filter(F.col(value) != 0)


def add_differences(
    df: DataFrame, base: str, schema: StructType, value: str, batch_id: int, merge_every: int = 16
) -> None:
    """Add the ``value`` of each key of ``df`` (``schema``) to a table of sums, as batch ``batch_id``."""
    append_changes(df, base, schema, _summed(schema, value), batch_id, merge_every)


def read_sums(spark: SparkSession, base: str, schema: StructType, value: str, upto: int | None = None) -> DataFrame:
    """The sums other than 0 after batch ``upto`` (the last one when None)."""
    return read_merged(spark, base, schema, _summed(schema, value), upto)


def bucket_of(col: str, buckets: int):
    """Hash bucket of a key column, for tables rewritten one bucket at a time."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _bucket_paths(spark: SparkSession, base: str, buckets: Sequence[int] | None, before: int) -> list[str]:
    names = subfolders(spark, base)
    wanted = None if buckets is None else {f"bucket={b}" for b in buckets}
    paths = []
    for name in names:
        if not name.startswith("bucket=") or (wanted is not None and name not in wanted):
            continue
        done = [n for n in subfolders(spark, f"{base}/{name}") if n.startswith("batch=") and int(n[6:]) < before]
        if done:
            paths.append(f"{base}/{name}/{max(done, key=lambda n: int(n[6:]))}")
    return paths


def read_buckets(
    spark: SparkSession,
    base: str,
    schema: StructType,
    buckets: Sequence[int] | None = None,
    before: int = 1 << 62,
) -> DataFrame:
    """The newest version, written before batch ``before``, of each bucket.

    ``buckets`` limits the read to those buckets (all when None). A bucket
    table is rewritten one touched bucket at a time: batch K writes
    ``bucket=<b>/batch=<K>`` for the buckets it changed, so a batch costs the
    size of its buckets, not of the whole table, and a replayed batch
    rewrites exactly its own folders.
    """
    paths = _bucket_paths(spark, base, buckets, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_buckets(df: DataFrame, base: str, batch_id: int) -> None:
    """Write the new versions of the buckets in ``df`` (it has a ``bucket`` column)."""
    append_batch(df.withColumn("batch", F.lit(batch_id).cast("bigint")), base, ["bucket"])
