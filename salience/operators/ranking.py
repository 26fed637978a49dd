"""Ordering, top-N and positions, globally or within groups.

A top N of any size is ``orderBy(...).limit(n)``, and per group ``row_number() <= n``.
Spark limits both before the shuffle: each task sends at most N rows, or N of every
group, so a hot group costs no more than others. ``salience.session`` has the two
settings from which N on Spark sorts on disk instead of in memory.

To keep all rows (``n < 0``) and for full positions, a group or the whole table never
goes into one task: rows are range-partitioned on the ordering, each row gets its
index within its partition, and a per-partition size table (one row per
partition and group piece, so bounded by the number of groups plus
partitions) turns that into an exact position.

The range-partitioned, sorted rows are checkpointed to the shared checkpoint
folder before they are numbered. Both the size table and the numbered rows
read that one copy; recomputing the sort instead could sample different
range bounds (its input order is not fixed) and number the rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salience.plans.workspace import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def positions(
    df: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add ``name``: the 0-based place of each row in ``order`` within ``by``.

    ``order`` must make the ordering total (end it with unique id columns).
    Works at any group size: a hot group is spread over several range
    partitions instead of sorted in one task.
    """
    by = list(by)
    keys = [F.col(b) for b in by] + [F.col(o) if isinstance(o, str) else o for o in order]
    ordered = (
        df.repartitionByRange(_partitions(df), *keys)
        .sortWithinPartitions(*keys)
        .transform(checkpointed)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
    )
    pieces = ordered.groupBy("_part", *by).agg(
        F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    ) if by else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    pieces = pieces.select(
        F.col("_part").alias("_p_part"),
        *[F.col(b).alias(f"_p_{b}") for b in by],
        "_first_mid",
        "_before",
    )
    cond = [ordered["_part"] == pieces["_p_part"]] + [
        ordered[b].eqNullSafe(pieces[f"_p_{b}"]) for b in by
    ]
    out = ordered.join(pieces, cond, "inner").withColumn(
        name, (F.col("_before") + F.col("_mid") - F.col("_first_mid")).cast("bigint")
    )
    return out.drop("_mid", "_part", "_p_part", "_first_mid", "_before", *[f"_p_{b}" for b in by])


def top_n(
    df: DataFrame,
    n: int,
    order: Sequence[str | Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` from 1.

    ``n = 0`` gives no rows and ``n < 0`` keeps every row. These are N rows,
    not N distinct scores; ``order`` should end in unique ids for a total order.
    """
    if n >= 0:
        keys = [F.col(o) if isinstance(o, str) else o for o in order]
        head = df.orderBy(*keys).limit(n)
        # Only the n rows asked for reach this window.
        return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)))
    return positions(df, order, name="_pos").withColumn(rank_col, (F.col("_pos") + 1).cast("int")).drop("_pos")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    n: int,
    order: Sequence[str | Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of every group of ``by``; ``rank`` from 1 per group.

    Null group values form their own group. ``n < 0`` keeps every row.
    """
    if n >= 0:
        keys = [F.col(o) if isinstance(o, str) else o for o in order]
        w = Window.partitionBy(*by).orderBy(*keys)
        return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
    return positions(df, order, by=by, name="_pos").withColumn(rank_col, (F.col("_pos") + 1).cast("int")).drop("_pos")
