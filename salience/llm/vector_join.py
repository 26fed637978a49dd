"""Near-duplicate vectors, found through the reference points they are nearest to.

Similar vectors see the same reference points (pivots) as nearest. Every vector is
described by its nearest pivots in order, and entered in the inverted lists of most
of them. Two vectors that share enough pivots meet in the list of the first one
they share, where their cosine is computed.

Lists are read in blocks, and every two blocks of a list are compared as matrices.
A comparison returns a count and one link per vector, never all pairs. Vectors
within half the link angle of their nearest pivot are linked with each other by
geometry, so a large group of near copies is counted without comparing it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salience.llm.components import connected_components
from salience.plans.workspace import checkpointed

NEAREST, SHARED = 6, 2  # pivots that describe a vector, and how many two vectors must share
SAMPLE = 16  # vectors looked at for each pivot
MOST_PIVOTS = 4096  # so that the driver holds at most 65,536 sampled vectors
APART = 0.8  # largest cosine of two pivots
BLOCK = 1024  # vectors compared at a time

LIST = ["label", "size", "pivot", "core"]
CONTENT = ["nodes", "vectors", "nearest"]


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as double-precision rows of length 1; all have ``size`` components."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _resized(x: np.ndarray, size: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, max(size - x.shape[1], 0))))[:, :size]


def _by_size(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    sizes = pc.list_value_length(vectors).to_numpy()
    return ((int(s), np.flatnonzero(sizes == s)) for s in np.unique(sizes))


def choose_pivots(sample: pa.Array, count: int, least_cosine: float) -> np.ndarray:
    """At most ``count`` reference points that are well apart, those near few vectors first.

    Each is moved to the middle of the sampled vectors that would be linked to it.
    """
    if not len(sample):
        return np.ones((1, 1))
    longest = pc.max(pc.list_value_length(sample)).as_py()
    x = np.vstack([_resized(_unit(sample.take(pa.array(rows)), s), longest) for s, rows in _by_size(sample)])
    pivots = np.empty((count, longest))
    found = 0
    for row in x[np.random.default_rng(0).permutation(len(x))]:
        if found < count and (found == 0 or (pivots[:found] @ row).max() < APART):
            pivots[found] = row
            found += 1
    middles = np.vstack([x[x @ p >= least_cosine].sum(axis=0) for p in pivots[:found]])
    middles /= np.linalg.norm(middles, axis=1, keepdims=True)
    near = np.argsort(-(x @ middles.T), axis=1)[:, :NEAREST]
    return middles[np.argsort(np.bincount(near.ravel(), minlength=found), kind="stable")]


def _enter(pivots: np.ndarray, least_cosine: float):
    """One row for each list that a vector is entered in.

    With its pivots in a fixed order, leaving out the last ``SHARED - 1`` loses no pair
    that shares enough of them.
    """
    nearest = min(NEAREST, len(pivots))
    lists = nearest - min(SHARED, nearest) + 1
    tight = math.sqrt((1 + least_cosine) / 2) + 1e-9  # cosine of half the link angle

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(low, BLOCK) for b in batches for low in range(0, len(b), BLOCK)):
            for size, rows in _by_size(part["vector"]):
                same = part.take(pa.array(rows))
                points = _resized(pivots, size)
                cosines = _unit(same["vector"], size) @ points.T / (np.linalg.norm(points, axis=1) + 1e-300)
                order = np.argsort(-cosines, axis=1, kind="stable")[:, :nearest].astype(np.int32)
                core = np.where(cosines[np.arange(len(rows)), order[:, 0]] >= tight, order[:, 0], -1).astype(np.int32)
                chosen = np.sort(order, axis=1)
                own = same.take(pa.array(np.repeat(np.arange(len(rows)), lists)))
                described = pa.FixedSizeListArray.from_arrays(pa.array(np.repeat(chosen, lists, axis=0).ravel()), nearest)
                yield pa.RecordBatch.from_arrays(
                    [own["label"], pa.array(np.full(len(own), size, np.int32)), pa.array(chosen[:, :lists].ravel()),
                     pa.array(np.repeat(core, lists)), own["node"], own["vector"], described.cast(pa.list_(pa.int32()))],
                    [*LIST, "node", "vector", "nearest"],
                )

    return enter


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one list as one row, at most ``BLOCK`` at a time."""
    for batch in batches:
        keys = list(zip(*[batch[c].to_pylist() for c in LIST]))
        starts = [k for k in range(len(keys)) if k == 0 or keys[k] != keys[k - 1]]
        cuts = [c for a, b in zip(starts, [*starts[1:], len(keys)]) for c in range(a, b, BLOCK)]
        parts = [batch.slice(a, b - a) for a, b in zip(cuts, [*cuts[1:], len(keys)])]
        packed = [
            [p["node"].to_numpy().tobytes() for p in parts],
            *[[p[c].flatten().to_numpy().tobytes() for p in parts] for c in ("vector", "nearest")],
        ]
        first = batch.take(pa.array(cuts, pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [*[first[c] for c in LIST], first["node"], *[pa.array(p, pa.binary()) for p in packed]],
            [*LIST, "block", *CONTENT],
        )


def _unpacked(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, vectors, nearest = (row[f"{side}_{c}"] for c in CONTENT)
    nodes = np.frombuffer(nodes, np.int64)
    width = np.float32 if len(vectors) == 4 * row["size"] * len(nodes) else np.float64
    components = pa.ListArray.from_arrays(
        np.arange(len(nodes) + 1, dtype=np.int32) * row["size"], np.frombuffer(vectors, width)
    )
    return nodes, _unit(components, row["size"]), np.frombuffer(nearest, np.int32).reshape(len(nodes), -1)


def _share(a: np.ndarray, b: np.ndarray, pivot: int) -> np.ndarray:
    """For all pairs, whether they share enough pivots, of which ``pivot`` is the first."""
    count = np.zeros((len(a), len(b)), np.int8)
    for p in a.T:
        for q in b.T:
            same = p[:, None] == q
            count += same
            count[same & (p < pivot)[:, None]] = -100
    return count >= min(SHARED, a.shape[1])


def _least_reached(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest number that each row (``a``) and column (``b``) reaches over links."""
    none = np.iinfo(np.int64).max
    while True:
        rows = np.minimum(a, np.where(linked, b, none).min(axis=1))
        columns = np.minimum(b, np.where(linked, rows[:, None], none).min(axis=0))
        if (rows == a).all() and (columns == b).all():
            return a, b
        a, b = rows, columns


def _compare(least_cosine: float):
    """Links of each vector of two blocks, and the least vector that it reaches there."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for k in range(len(batch)) for r in batch.slice(k, 1).to_pylist()):
            (a, x, p), (b, y, q) = _unpacked(row, "a"), _unpacked(row, "b")
            linked = _share(p, q, row["pivot"]) & (x @ y.T >= least_cosine)
            if row["itself"]:
                np.fill_diagonal(linked, False)
            least = _least_reached(linked, a, b)
            sides = [(a, linked.sum(axis=1), least[0]), (b, linked.sum(axis=0), least[1])][: 1 if row["itself"] else 2]
            node, links, least = (np.concatenate(c) for c in zip(*sides))
            has = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[has]), pa.array(links[has].astype(np.int64)), pa.array(least[has])], ["node", "links", "least"]
            )

    return compare


def similar_vectors(
    embeddings: DataFrame,
    least_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Vectors of the same label and length are linked from a cosine of
    ``least_cosine`` on. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reached over links, and the row whose own id
    that is is ``kept``. All links found are real; a few close to the least
    cosine may be missed, as their vectors share too few pivots.

    Vectors that are null, empty or all zero, or hold a null or a number that isn't
    finite, link with nothing, nor do those without a label or id. Rows that repeat
    an id share one result, which has the links of all of them.
    """
    usable = F.expr(
        "size(vector) > 0 AND exists(vector, v -> v <> 0) AND "
        "forall(vector, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('infinity'))"
    )
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("node"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    rows = rows.filter(F.col("node").isNotNull() & F.col("label").isNotNull() & usable)
    # The number of pivots grows with the root of the table, and so does the length of a list.
    count = min(max(2 * math.isqrt(rows.count()), 16), MOST_PIVOTS)
    sample = rows.orderBy(F.xxhash64("node", "label"), "node").limit(SAMPLE * count).select("vector").toArrow()
    pivots = choose_pivots(sample["vector"].combine_chunks(), count, least_cosine)

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("label", "vector")}
    key = f"label {kinds['label']}, size int, pivot int, core int"
    entries = rows.mapInArrow(
        _enter(pivots, least_cosine), f"{key}, node long, vector {kinds['vector']}, nearest array<int>"
    )
    tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = entries.repartitionByRange(tasks, *LIST, "node").sortWithinPartitions(*LIST, "node").mapInArrow(
        _pack, f"{key}, block long, " + ", ".join(f"{c} binary" for c in CONTENT)
    )
    a, b = (
        blocks.select("label", "size", "pivot", *[F.col(c).alias(f"{s}_{c}") for c in ("core", "block", *CONTENT)])
        for s in "ab"
    )
    pairs = a.join(b, ["label", "size", "pivot"]).filter(
        "(a_core, a_block) <= (b_core, b_block) AND NOT (a_core = b_core AND a_core >= 0)"
    )
    compared = pairs.select(
        "size", "pivot", F.expr("a_block = b_block AND a_core = b_core").alias("itself"),
        *[f"{s}_{c}" for s in "ab" for c in CONTENT],
    ).mapInArrow(_compare(least_cosine), "node long, links long, least long")

    # Each vector stands in several lists; one of these is enough to find its group.
    cores = entries.filter("core >= 0").select("label", "size", "core", "node").distinct()
    group = ["label", "size", "core"]
    groups = cores.groupBy(*group).agg((F.count("*") - 1).alias("links"), F.min("node").alias("least"))
    links = compared.union(cores.join(groups, group).select("node", "links", "least")).filter("links > 0")
    links = checkpointed(links)  # read for the counts and for the groups

    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    reached = connected_components(links, "node", "least")
    own = embeddings.select(F.col(id_col).alias("vec_id"))
    found = totals.join(reached, "node", "left").withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    return own.join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
