"""From raw documents to a training mix, in five stages.

Every stage takes the documents that the one before it kept, and is written
to the shared folder before the next one reads it, so a lost executor costs
one stage's work at most. A document with a null id passes the stages that
drop documents by id, and rows that repeat an id are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salience.llm.decontamination import find_contamination
from salience.llm.line_dedup import drop_repeated_passages
from salience.llm.mixing import mix_sources
from salience.llm.ngram_join import near_duplicates
from salience.llm.queries import toxicity_of
from salience.plans.workspace import fresh_dir
from salience.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network doesn't reject."""
    return _without(docs, toxicity_of(spark, docs, tables_dir).filter("predicted = 1"))


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those left with nothing go."""
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cleaned = drop_repeated_passages(docs).filter((F.col("removed_passages") == 0) | has_words)
    size = F.when(F.col("removed_passages") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return _without(docs, near_duplicates(docs).filter("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without much benchmark text."""
    benchmark = read_table(spark, tables_dir, "benchmark", spread_rows=False)
    return _without(docs, find_contamination(docs, benchmark).filter("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, with ``repeats``: how often each is taken (in place of a column of that name)."""
    docs = docs.drop("repeats")
    taken = mix_sources(docs).filter("taken > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(
        F.max((F.col("taken") / F.col("size")).cast("int")).alias("repeats")
    )
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id"))).select(*docs.columns, "repeats")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated passages", drop_repeats),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents", spread_rows=False)
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
