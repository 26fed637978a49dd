"""The operators of this subpackage applied to the standard tables.

Every function takes the session and the folder that holds the tables, works
on all rows and whole texts, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salience.llm.chat_format import conversation_digests, format_conversations
from salience.llm.conversation_repair import repair_conversations
from salience.llm.decontamination import find_contamination
from salience.llm.exact_dedup import exact_groups
from salience.llm.filter_audit import audit_filters
from salience.llm.html_text import page_text
from salience.llm.licenses import scan_licenses
from salience.llm.line_dedup import drop_repeated_passages
from salience.llm.mixing import mix_sources
from salience.llm.ngram_join import near_duplicates
from salience.llm.token_counts import count_tokens
from salience.llm.toxicity import score_toxicity, train, training_rows
from salience.llm.vector_join import similar_vectors
from salience.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents", spread_rows=False)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with passages that another document has already cut out."""
    return drop_repeated_passages(_documents(spark, tables_dir))


def document_exact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have identical texts, and which of them stays."""
    return exact_groups(_documents(spark, tables_dir))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark table."""
    return find_contamination(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark", spread_rows=False))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(_documents(spark, tables_dir))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mix_sources(_documents(spark, tables_dir))


def conversation_windows(turns: DataFrame) -> DataFrame:
    """Digests of conversations, read back from their formatted training windows."""
    return conversation_digests(format_conversations(turns))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every stored page."""
    return page_text(read_table(spark, tables_dir, "pages", spread_rows=False))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document declares."""
    return scan_licenses(_documents(spark, tables_dir))


def toxicity_of(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxicity scores of ``docs`` from a network trained on labelled ones among them.

    Labels of a third of the ids are never learned from, so that they can
    measure the network: ``held_out`` marks these rows.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"], spread_rows=False).filter(~held_out)
    network = train(training_rows(docs, labels))
    return score_toxicity(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is."""
    return toxicity_of(spark, _documents(spark, tables_dir), tables_dir)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near duplicates of its label every vector has, and which vector of their group stays."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings", spread_rows=False))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from every language, in every order."""
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality", "toxic"], spread_rows=False)
    return audit_filters(_documents(spark, tables_dir), labels)


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the repaired turns."""
    said = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns, conversations).withColumn(
        "repaired_sha256", F.sha2(F.array_join(said, "\n"), 256)
    ).drop("repaired")
