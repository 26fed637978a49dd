"""Summaries of conversations (``conversations``: conv_id, turn, role, text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salience.operators.counting import count_tokens
from salience.operators.lines import split_lines
from salience.operators.ranking import top_n_per_group
from salience.operators.scoring import line_scores
from salience.sources.tables import read_table, spread


def conversation_summaries(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Every conversation's N best lines over all turns, under its own word counts.

    Rows are taken as they are, repeated turns included, so each stored row
    gets an id from its place in the scan before anything else happens.
    Ties break by (turn, line_no, sentence bytes).
    """
    rows = read_table(spark, tables_dir, "conversations", ["conv_id", "turn", "role", "text"], False)
    rows = spread(rows.withColumn("row_id", F.monotonically_increasing_id()))
    lines = split_lines(rows, "text")
    ids = ["row_id", "line_no"]
    counts = count_tokens(lines, ["conv_id"])
    best = line_scores(lines, counts, [*ids, "turn", "conv_id"], ["conv_id"], null_groups=False)
    order = [F.desc("score"), F.asc("turn"), F.asc("line_no")]
    if n >= 0:
        # Lines that tie for the last place all stay until their text decides.
        place = F.rank().over(Window.partitionBy("conv_id").orderBy(*order))
        best = best.withColumn("place", place).filter(F.col("place") <= n).drop("place")
    texts = lines.select(*ids, "role", "sentence").join(best, ids)
    out = top_n_per_group(texts, ["conv_id"], n, [*order, "sentence", "row_id"])
    return out.select("conv_id", "rank", "turn", "role", "line_no", "score", "sentence")
