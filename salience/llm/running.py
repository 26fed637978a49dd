"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salience.plans.workspace import checkpointed


def running_total(
    df: DataFrame, value: str, order: Sequence[str], by: Sequence[str] = (), name: str = "before", opening: str | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come earlier.

    The column ``opening``, if one is named, gets the value that it has in the
    first row of the group in all its rows.

    Rows are ordered by ``order`` within ``by`` (null values are a group).
    They are range-partitioned on both, so a large group spreads over many
    tasks; each task sums its own stretch, and a table with one row per
    stretch adds what stands before it. The sorted rows are checkpointed, as
    both steps must see the same stretches. Rows with equal ``order`` are
    taken in any order.
    """
    by, order = list(by), list(order)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = ["_task", *[f"_by_{b}" for b in by]]
    rows = (
        df.repartitionByRange(tasks, *by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .transform(checkpointed)
    )
    sums = rows.groupBy("_task", *[F.col(b).alias(f"_by_{b}") for b in by]).agg(
        F.sum(value).alias("_sum"), F.min_by(opening or value, "_row").alias("_opening")
    )
    earlier = (
        Window.partitionBy(*stretch[1:]).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per task and group in it: far fewer than the input.
    first = F.coalesce(F.first("_opening").over(earlier), F.col("_opening")).alias("_opening")
    offsets = sums.select(*stretch, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"), first)
    inside = Window.partitionBy("_task", *by).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = [within["_task"] == offsets["_task"]] + [within[b].eqNullSafe(offsets[f"_by_{b}"]) for b in by]
    return within.join(offsets, same).select(
        *[F.col("_opening").alias(c) if c == opening else within[c] for c in df.columns],
        (F.col("_inside") + F.col("_offset")).alias(name),
    )
