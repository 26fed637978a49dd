"""The stages of the corpus pipeline on odd rows made up for the test."""

from __future__ import annotations

import pytest

pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, repeats string"
PASSAGE = " ".join(f"p{k}" for k in range(80))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with the tables that the stages read besides the documents."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = " ".join(f"q{k}" for k in range(20))
    spark.createDataFrame([("a", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_what_is_clean(spark, tables):
    rows = [
        (1, PASSAGE, "en", "a", 1, "x"), (2, f"\t\n{PASSAGE}\n \x0b", "en", "a", 1, "x"), (3, "", None, None, 0, None),
        (None, "no id but words", "en", "a", 1, "x"), (5, None, "en", "b", None, None),
        (6, " ".join(f"q{k}" for k in range(20)), "en", "b", 1, "x"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {}
    for name, stage in pipeline.STAGES:
        docs = spark.createDataFrame(
            stage(spark, docs, tables).collect(), SCHEMA if name != "source mix" else SCHEMA.replace("repeats string", "repeats int")
        )
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["toxicity"] == {1, 2, 3, None, 5, 6}
    assert kept["repeated passages"] == {1, 3, None, 5, 6}  # of 2, only white space was left
    assert kept["benchmark contamination"] == {1, 3, None, 5}
    assert {1, None} >= kept["source mix"] and docs.filter("repeats < 1").isEmpty()
    mixed = pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA).filter("doc_id is null"), tables)
    assert mixed.filter("doc_id is null").count() == 1 and mixed.columns.count("repeats") == 1


def test_stages_on_an_empty_table(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
