"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled but repeatable order, up to
three times over. A document's virtual finish time is the number of words its
source has sent once it is through, divided by the source's target; sorting
all queues by finish time serves every source in proportion to its target.
The mix is the head of that order, cut where it reaches the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salience.llm.running import running_total
from salience.plans.workspace import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
# How often a document may be taken, and so how far a source can be stretched.
MOST_REPEATS = 3


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, size``.

    Sources by code point, null last, weigh 1, 2, 3, 1, 2, 3 and so on and
    share the total size by weight. A target stops at three times its
    source's size, and the excess goes to the others by weight until none is
    above. Sorting by size per weight finds that level in one pass: sources
    are capped in this order, and the first that fits ends it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()  # one row per source
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = totals.withColumn("weight", (place - 1) % 3 + 1).withColumn(
        "cap", F.lit(MOST_REPEATS) * F.col("source_size")
    )
    # Sources with the least room per weight reach their cap first.
    by_room = Window.orderBy((F.col("cap") / F.col("weight")), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        ranked.withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.col("weights"))
        .withColumn("fits", F.col("level") * F.col("weight") <= F.col("cap"))
        # The level of the first source that fits holds for all after it.
        .withColumn("level", F.first(F.when(F.col("fits"), F.col("level")), ignorenulls=True).over(
            by_room.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return shared.select(
        "source",
        "source_size",
        F.when(F.col("level").isNull(), F.col("cap").cast("double"))
        .otherwise(F.col("level") * F.col("weight"))
        .alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes of every document; one row per document.

    Returns ``doc_id, size, source_size, target, taken``. ``taken`` counts
    repeats, so it is 0 to 3 times ``size``. Null text has size 0, a null
    source is a source of its own, and a source without words gets no target.
    The same rows and seed give the same mix on any cluster. Rows that repeat
    an id are documents of their own.
    """
    words: Column = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.alias("size")
    ).transform(checkpointed)
    targets = source_targets(sized).withColumnRenamed("source", "name").transform(checkpointed)
    draws = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    queues = running_total(draws, "size", ["draw", "doc_id", "size"], ["source"])
    queues = queues.join(targets, F.col("source").eqNullSafe(F.col("name")), "left").drop("source", "name")

    def finish(turn: Column) -> Column:
        sent = turn * F.col("source_size") + F.col("before") + F.col("size")
        return F.struct((sent / F.nullif("target", F.lit(0.0))).alias("finish"), "draw", "doc_id", "size")

    served = queues.filter("size > 0").select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), finish)).alias("place")
    ).select("place.*")
    order = ["finish", "draw", "doc_id", "size"]
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    # The last document served before the budget runs out: a single row.
    last = running_total(served, "size", order).filter(F.col("before") < budget).agg(
        F.max(F.struct(*order)).alias("place")
    ).first()["place"]
    if last is None:
        times = F.lit(0)
    else:
        end = F.struct(*[F.lit(last[c]).cast(served.schema[c].dataType).alias(c) for c in order])
        times = sum((finish(F.lit(r)) <= end).cast("int") for r in range(MOST_REPEATS))
    return queues.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.col("size") * times).otherwise(0).cast("bigint").alias("taken"),
    )
