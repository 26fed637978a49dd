"""The vector join against comparing all vectors, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from salience.llm.vector_join import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links string, node int"  # the last two clash with inner names


def with_cosine(draw, base: np.ndarray, cosine: float) -> np.ndarray:
    other = draw.normal(size=len(base))
    other -= (other @ base) * base / (base @ base)
    return cosine * base / np.linalg.norm(base) + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    x = np.array([r[1] for r in rows], np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    ids = np.array([r[0] for r in rows])
    least = ids.copy()
    while True:
        new = np.minimum(least, np.where(linked, least, 1 << 60).min(axis=1))
        if (new == least).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), least)}
        least = new


@pytest.fixture()
def small_blocks(spark):
    """Lists are read in several blocks each."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 32)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_links_of_copies_groups_and_chains(spark, small_blocks):
    draw = np.random.default_rng(2)
    vectors = [v for v in draw.normal(size=(600, 32))]
    big = draw.normal(size=32)
    vectors += [with_cosine(draw, big, 0.995) for _ in range(250)]  # a large group of near copies
    vectors += [big * 3] * 20 + [with_cosine(draw, big, 0.95) for _ in range(40)]
    for base in vectors[:100]:
        vectors += [with_cosine(draw, base, c) for c in (0.97, 0.985)]
    rows = [(k * 7 % 1129, [float(c) for c in v], int(k % 9 == 0), "x", 1) for k, v in enumerate(vectors)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    want = expected(rows)
    assert len(got) == len(want)
    found, real = sum(n for n, _ in got.values()), sum(n for n, _ in want.values())
    assert all(got[k][0] <= want[k][0] for k in want) and found >= 0.99 * real
    assert sum(got[k][1] == want[k][1] for k in want) >= 0.98 * len(want)


def test_recall_just_above_the_limit(spark):
    draw = np.random.default_rng(4)
    bases = draw.normal(size=(3000, 64))
    rows = [(2 * k + j, [float(c) for c in v], k % 3, "", 0) for k, b in enumerate(bases) for j, v in enumerate((b, with_cosine(draw, b, 0.935)))]
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA)).filter("n_links = 1").count()
    assert got >= 0.9 * len(rows)


def test_vectors_that_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [(k, v, 1, "", 0) for k, v in enumerate([*odd, *odd])]
    rows += [(20, [1.0, 2.0], None, "", 0), (21, [1.0, 2.0], None, "", 0), (None, [1.0, 2.0], 1, "", 0)]
    rows += [(30, [1.0, 2.0], 1, "", 0), (31, [2.0, 4.0], 1, "", 0), (32, [1.0, 2.0, 0.0], 1, "", 0), (33, [3e38, 3e38], 1, "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.vec_id: tuple(r)[1:] for r in similar_vectors(table).collect()}
    assert got.pop(30) == (2, 30, True) and got.pop(31) == (2, 30, False) and got.pop(33) == (2, 30, False)
    assert got.pop(None) == (0, None, None) and all(v == (0, k, True) for k, v in got.items())
    assert similar_vectors(table.limit(0)).count() == 0
    twice = similar_vectors(table.filter("vec_id >= 30").union(table.filter("vec_id = 31"))).collect()
    assert sorted(r.vec_id for r in twice) == [30, 31, 31, 32, 33]
