"""Exact deduplication by content-defined chunk recipes.

A text is cut at sentence and line ends into chunks of about half a thousand
characters, so equal passages give equal chunks wherever they stand. Every
chunk becomes a 64-bit identifier, and a document becomes its recipe, the
ordered list of those identifiers. Two texts are equal exactly when their
recipes are, provided each identifier stands for one byte string; that is
verified over the whole corpus by comparing the chunks that share an
identifier, and a collision makes the corpus take another hash seed.

Chunk texts cross the network once, for that comparison. Grouping and joining
move recipes only, so a long document is never shuffled as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first sentence or line end at least 512 characters into a chunk ends it;
# a stretch without one is cut at 4096 characters.
CHUNK = r"(?s).{512,4095}?[.!?\n]|.{1,4096}"


def chunks_of(text: str) -> Column:
    """Array of the chunks of a text column; joined together they give the text."""
    return F.regexp_extract_all(F.col(text), F.lit(CHUNK), F.lit(0))


def has_collision(texts: DataFrame, seed: int) -> bool:
    """Whether two different chunks of column ``text`` share an identifier."""
    chunks = texts.select(F.explode(chunks_of("text")).alias("chunk"))
    same_id = chunks.groupBy(F.xxhash64(F.lit(seed), "chunk")).agg(
        F.min("chunk").alias("least"), F.max("chunk").alias("greatest")
    )
    return not same_id.filter("least <> greatest").isEmpty()


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are identical; one row per row of ``docs``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: of equal texts
    the row with the largest id stays. A null text counts as empty, and all
    empty texts are equal. Rows that repeat an id and its text are kept or
    dropped together. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    seed = 0
    while has_collision(texts, seed):
        seed += 1
    recipes = texts.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks_of("text"), lambda c: F.xxhash64(F.lit(seed), c)).alias("recipe"),
    ).withColumn("recipe_key", F.xxhash64("recipe"))
    groups = (
        recipes.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        # Joining on a key that the aggregation did not use gives this side an
        # exchange of its own, so Spark can split the partition of a hot group.
        .withColumn("recipe_key", F.xxhash64("recipe"))
    )
    return recipes.join(groups, ["recipe_key", "recipe"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
