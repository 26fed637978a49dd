"""Jobs over stored corpus files (``corpus_files``) and saved count files.

These re-create the original command-line jobs as Spark jobs: the word-count
job per folder, the sentence scorer with a saved count file, and the whole
count-then-summarize pipeline, each writing plain-text outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salience.operators.counting import count_tokens, word_count
from salience.plans.summarize import summarize_per_group, summarize_with_counts
from salience.plans.workspace import checkpointed, fresh_dir
from salience.sinks.text_files import write_summary, write_word_counts
from salience.sources.corpus import is_data_file, read_corpus_lines
from salience.sources.count_files import load_count_lines
from salience.sources.tables import read_table

LINE_IDS = ["file_id", "line_no"]
NAME_ORDER = ["name", "line_no"]


def corpus_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored file: data or not, byte-order mark, line-end kind, lines, final line end."""
    files = read_table(spark, tables_dir, "corpus_files", ["file_id", "name", "content"])
    c = F.col("content")
    crlf = c.contains("\r\n")
    lone_cr = c.rlike("\r(?!\n)")
    lone_lf = c.rlike("(?<!\r)\n")
    kinds = crlf.cast("int") + lone_cr.cast("int") + lone_lf.cast("int")
    line_end = (
        F.when(kinds == 0, "none")
        .when(kinds > 1, "mixed")
        .when(crlf, "CRLF")
        .when(lone_cr, "CR")
        .otherwise("LF")
    )
    from salience.functions.text import BYTE_ORDER_MARK, text_lines

    return files.select(
        "file_id",
        is_data_file().alias("is_data"),
        c.startswith(BYTE_ORDER_MARK).alias("has_bom"),
        line_end.alias("line_end"),
        F.size(text_lines(c)).cast("bigint").alias("n_lines"),
        c.rlike("[\r\n]\\z").alias("final_line_end"),
    )


def corpus_read_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every data file, blank lines and duplicate files included."""
    return read_corpus_lines(spark, tables_dir).select("file_id", "folder", "name", "line_no", "sentence")


def folder_summaries(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Every folder's N best lines under that folder's own word counts."""
    lines = read_corpus_lines(spark, tables_dir)
    out = summarize_per_group(
        lines, LINE_IDS, ["folder"], n, order_ids=NAME_ORDER, text_cols=["sentence"], null_groups=False
    )
    return out.select("folder", "name", "line_no", "score", "sentence", "rank")


def _parse_count_output(df: DataFrame) -> DataFrame:
    parts = F.substring_index("value", "\t", 1), F.substring_index("value", "\t", -1)
    return df.select(*[c for c in df.columns if c != "value"], parts[0].alias("word"), parts[1].cast("bigint").alias("cnt"))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every folder's data files and write one count output per folder.

    The outputs go to ``folder=<name>`` subfolders of a fresh folder (an
    existing output folder is an error), as ``word<TAB>count`` lines in byte
    order of word. Returns the counts read back from the written files.
    """
    counts = count_tokens(read_corpus_lines(spark, tables_dir), ["folder"])
    out = fresh_dir(spark, "word-count-job")
    write_word_counts(counts, out, by=["folder"])
    return _parse_count_output(spark.read.schema("value string, folder string").text(out)).select("folder", "word", "cnt")


def _largest_folder(spark: SparkSession, tables_dir: str) -> F.Column:
    """The folder holding the most bytes of data files (ties by name), as a scalar."""
    files = read_table(spark, tables_dir, "corpus_files", ["folder", "name", "size_bytes"], False)
    sizes = files.filter(is_data_file()).groupBy("folder").agg(F.sum("size_bytes").alias("b"))
    return sizes.orderBy(F.desc("b"), "folder").limit(1).select("folder").scalar()


def _longest_count_file(count_lines: DataFrame) -> F.Column:
    """The saved count file with the most lines (ties by path), as a scalar."""
    sizes = count_lines.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    return sizes.orderBy(F.desc("n"), "path").limit(1).select("path").scalar()


def _folder_lines(spark: SparkSession, tables_dir: str, folder: str | None) -> DataFrame:
    chosen = F.lit(folder) if folder is not None else _largest_folder(spark, tables_dir)
    return read_corpus_lines(spark, tables_dir).filter(F.col("folder") == chosen)


def text_summarizer_job(
    spark: SparkSession, tables_dir: str, folder: str | None = None, n: int = 10
) -> DataFrame:
    """Count one input folder, then summarize it with those counts, writing both.

    The folder's lines are read once and checkpointed to the shared folder;
    the count output and the summary both come from that copy. Both outputs
    go to fresh folders and writing into an existing one is an error.
    """
    lines = _folder_lines(spark, tables_dir, folder).select(*LINE_IDS, "name", "sentence").transform(checkpointed)
    counts = word_count(lines)
    base = fresh_dir(spark, "text-summarizer")
    write_word_counts(counts, f"{base}/counts")
    summary = summarize_with_counts(lines, counts, LINE_IDS, n, order_ids=NAME_ORDER, text_cols=["sentence"])
    summary = summary.select("name", "line_no", "score", "sentence", "rank").transform(checkpointed)
    write_summary(summary, f"{base}/summary", single_file=n >= 0)
    return summary


def sentence_scorer_job(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    counts_path: str | None = None,
    n: int = 10,
) -> DataFrame:
    """Score one input folder with one saved count file; return and write the N best lines.

    The count file is loaded as the original loader does (stopping at its
    first malformed line, a later line winning) into one table that every
    task shares; Spark broadcasts it when its measured size allows.
    """
    count_lines = read_table(spark, tables_dir, "count_lines", ["path", "line_no", "raw"])
    chosen = F.lit(counts_path) if counts_path is not None else _longest_count_file(count_lines)
    counts = load_count_lines(count_lines.filter(F.col("path") == chosen), "stop").select("word", "cnt")
    lines = _folder_lines(spark, tables_dir, folder)
    summary = summarize_with_counts(lines, counts, LINE_IDS, n, order_ids=NAME_ORDER, text_cols=["sentence"])
    summary = summary.select("name", "line_no", "score", "sentence", "rank").transform(checkpointed)
    write_summary(summary, fresh_dir(spark, "sentence-scorer"), single_file=n >= 0)
    return summary
