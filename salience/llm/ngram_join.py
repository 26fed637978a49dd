"""Near duplicates by an exact Jaccard join of word n-gram sets.

The documents and their n-grams form a sparse incidence matrix M; the overlap
of every two documents is an entry of M times its transpose. Only pairs with a
similarity of 0.75 or more matter, so the product is cut down in blocks:

1. *Columns.* The n-grams are dealt out in blocks of columns, and each block
   finds which of its n-grams occur in more than one document. All others add
   nothing to any overlap.
2. *Rows.* A document with n n-grams needs an overlap of at least 0.75 n, so
   rows with fewer shared n-grams are discarded. Rows with equal sets are kept
   once.
3. *Blocks.* Two linked rows must have one of their first ``shared - 0.75 n``
   (and one) shared n-grams in common, in any fixed order. Rows connected by
   these form blocks, which nothing outside can link to. Each block is
   multiplied, a large one in tiles, and pairs below the overlap that their
   sizes ask for are discarded on the spot.

A tile returns a spanning forest of its links, never all pairs of a group, and
the links of all tiles join up to components. An n-gram that a third of all
documents hold is found shared inside the batches that hold it, and each batch
sends it once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salience.llm.components import connected_components
from salience.plans.workspace import checkpointed

WORDS = 5
# Two sets link when PART * overlap >= SHARE * union.
SHARE, PART = 75, 100
# Rows of a tile; its overlap table takes 4 MB.
TILE = 1024
# Documents whose n-grams are packed together.
BATCH = 4096
# Columns multiplied at a time; they take 8 MB in a full tile.
COLUMNS = 2048
# A little over PART / SHARE, so that sizes of linked sets are never two steps apart.
SIZE_STEP = 1.34

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_KEPT_WORDS = 50_000  # hashes remembered by a task


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > _KEPT_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: dict) -> np.ndarray:
    """Sorted distinct 48-bit hashes of the text's n-grams of words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ codes[k : len(codes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out >> np.uint64(16))


def _packed(grams: np.ndarray) -> bytes:
    """48-bit numbers in six bytes each."""
    return np.ascontiguousarray(grams).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(data: np.ndarray) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = data.reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _least_overlap(n):
    """Fewest shared n-grams with which a set of ``n`` can link to any other."""
    return -(-SHARE * n // PART)


def _incidence(n_blocks: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every batch of documents as a head row and a row for each block of columns.

    The head has the ids and sizes of the batch's documents and the n-grams
    that several of them hold; it goes to any block. A block gets every n-gram
    of the batch once, with the number of documents that hold it, and the
    document if it is one (else -1).
    """
    hashes = _WordHashes()
    parts = (batch[low : low + BATCH] for batch in batches for low in range(0, len(batch), BATCH))
    for k, batch in enumerate(parts):
        key = (TaskContext.get().partitionId() << 32) + k
        sets = [shingles(t.as_py(), hashes) for t in batch["text"]]
        sizes = np.array([len(s) for s in sets], np.int32)
        grams = np.concatenate([*sets, np.empty(0, np.uint64)])
        docs = np.repeat(np.arange(len(sets), dtype=np.int16), sizes)
        order = np.argsort(grams, kind="stable")
        grams, docs = grams[order], docs[order]
        starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][: len(grams)])
        counts = np.diff(np.r_[starts, len(grams)])
        shared = np.repeat(counts > 1, counts)
        rows = {
            "block": [key % n_blocks], "batch": [key], "ids": [batch["doc_id"].cast(pa.int64()).to_pylist()],
            "sizes": [sizes.tobytes()], "grams": [_packed(grams[shared])], "docs": [docs[shared].tobytes()],
            "held": [b""],
        }
        first, counts = grams[starts], counts.astype(np.int32)
        at = first % np.uint64(n_blocks)
        by_block = np.argsort(at, kind="stable")
        ends = np.searchsorted(at[by_block], np.arange(n_blocks + 1, dtype=np.uint64))
        for b in range(n_blocks):
            own = by_block[ends[b] : ends[b + 1]]
            if len(own):
                for name, value in (
                    ("block", b), ("batch", key), ("ids", None), ("sizes", None), ("grams", _packed(first[own])),
                    ("docs", np.where(counts[own] > 1, -1, docs[starts[own]]).astype(np.int16).tobytes()),
                    ("held", counts[own].tobytes()),
                ):
                    rows[name].append(value)
        yield pa.RecordBatch.from_pydict(rows, _PACKED)


_PACKED = pa.schema(
    [("block", pa.int32()), ("batch", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.binary()),
     ("grams", pa.binary()), ("docs", pa.binary()), ("held", pa.binary())]
)
_PACKED_SQL = "block int, batch bigint, ids array<bigint>, sizes binary, grams binary, docs binary, held binary"


_KINDS = {"sizes": np.int32, "docs": np.int16, "held": np.int32}


def _read(table: pa.Table, name: str) -> list[np.ndarray]:
    if name == "grams":
        return [_unpacked(np.frombuffer(x.as_buffer(), np.uint8)) for x in table[name]]
    return [np.frombuffer(x.as_buffer(), _KINDS[name]) for x in table[name]]


def _shared_columns(block: pa.Table) -> pa.Table:
    """Keep the n-grams that more than one document holds, with their number."""
    heads, asked = block.filter(block["ids"].is_valid()), block.filter(block["ids"].is_null())
    if not len(asked):
        return block
    grams, docs, held = _read(asked, "grams"), _read(asked, "docs"), _read(asked, "held")
    _, inverse = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(inverse, np.concatenate(held))[inverse].astype(np.int32)
    total = np.split(total, np.cumsum([len(g) for g in grams])[:-1])
    found = {
        "grams": [_packed(g[n > 1]) for g, n in zip(grams, total)],
        "docs": [d[n > 1].tobytes() for d, n in zip(docs, total)],
        "held": [n[n > 1].tobytes() for n in total],
    }
    for name, values in found.items():
        asked = asked.set_column(asked.schema.get_field_index(name), name, pa.array(values, pa.binary()))
    return pa.concat_tables([heads, asked])


def _rows(batch: pa.Table) -> pa.Table:
    """Put the documents of a batch together: id, size and, if it may link, its shared n-grams.

    The n-grams that the fewest documents hold come first.
    """
    head, rest = batch.filter(batch["ids"].is_valid()), batch.filter(batch["ids"].is_null())
    ids, sizes = head["ids"][0].as_py(), _read(head, "sizes")[0]
    none = np.empty(0, np.int32)
    grams = np.concatenate([none.astype(np.uint64), *_read(rest, "grams")])
    docs = np.concatenate([none, *_read(rest, "docs")]).astype(np.int32)
    held = np.concatenate([none, *_read(rest, "held")])
    several = np.flatnonzero(docs < 0)
    several = several[np.argsort(grams[several])]
    own_grams, own_docs = _read(head, "grams")[0], _read(head, "docs")[0]
    own_held = held[several[np.searchsorted(grams[several], own_grams)]] if len(own_grams) else none
    single = docs >= 0
    grams, docs, held = (
        np.concatenate(x) for x in ((grams[single], own_grams), (docs[single], own_docs), (held[single], own_held))
    )
    order = np.lexsort((grams, held, docs))
    per_doc = np.split(grams[order].view(np.int64), np.cumsum(np.bincount(docs, minlength=len(ids)))[:-1])
    may_link = [len(g) > 0 and len(g) >= _least_overlap(int(n)) for g, n in zip(per_doc, sizes)]
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "n_shingles": pa.array(sizes, pa.int64()),
            "grams": pa.array([g if m else None for g, m in zip(per_doc, may_link)], pa.list_(pa.int64())),
        }
    )


def links_of_tile(ids: np.ndarray, sizes: np.ndarray, grams: list[np.ndarray]) -> list[tuple]:
    """A spanning forest of the links between the sets of a tile, as pairs of ids."""
    m = len(ids)
    row = np.repeat(np.arange(m), [len(g) for g in grams])
    _, column, held = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = (held > 1)[column]
    row, column = row[shared], (np.cumsum(held > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((m, m), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        block = np.zeros((m, int(column[b - 1]) - low + 1), np.float32)
        block[row[a:b], column[a:b] - low] = 1
        overlap += block @ block.T
    union = sizes[:, None] + sizes[None, :] - overlap
    linked = PART * overlap.astype(np.float64) >= SHARE * union.astype(np.float64)
    forest, left = [], np.ones(m, bool)
    for start in range(m):
        if left[start]:
            left[start] = False
            edge = [start]
            while edge:
                at = edge.pop()
                new = np.flatnonzero(linked[at] & left)
                left[new] = False
                edge.extend(new)
                forest.extend((int(ids[at]), int(ids[n])) for n in new)
    return forest


def _multiply(tile: pd.DataFrame) -> pd.DataFrame:
    forest = links_of_tile(tile["doc_id"].to_numpy(), tile["n_shingles"].to_numpy(), list(tile["grams"]))
    return pd.DataFrame(forest, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near duplicates; one row per document.

    Returns ``doc_id, n_shingles, component_id``. Words are runs without ASCII
    white space, with A-Z in lower case; a document's set holds its distinct
    runs of five words, or all its words if it has fewer. Two documents link
    when their overlap is at least 75% of their union, and ``component_id`` is
    the smallest id reachable by links, the own one included. Null and empty
    texts have an empty set and link with nothing. Ids are integers; a row
    with a null id takes part with a component of its own (null). Rows that repeat
    an id with other texts share the smallest component of any of them.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    # As many blocks of columns as there are tasks reading documents, or reducers.
    n_blocks = max(texts.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = (
        texts.mapInArrow(partial(_incidence, n_blocks), _PACKED_SQL)
        .groupBy("block").applyInArrow(_shared_columns, _PACKED_SQL)
        .groupBy("batch").applyInArrow(_rows, "doc_id bigint, n_shingles bigint, grams array<bigint>")
        .transform(checkpointed)
    )
    may_link = rows.filter("grams is not null and doc_id is not null")
    # Equal sets share all their n-grams, so these lists identify them.
    whole = F.when(F.size("grams") == F.col("n_shingles"), F.sha2(F.concat_ws(",", "grams"), 256))
    # Linked rows have one of these first n-grams in common.
    needed = F.expr(f"size(grams) - ceil({SHARE} * n_shingles / {PART}) + 1").cast("int")
    narrow = may_link.select(
        "doc_id", "n_shingles", F.coalesce(whole, F.concat(F.lit("doc "), "doc_id")).alias("set_id"),
        F.slice("grams", 1, needed).alias("firsts"),
    )
    same_set = narrow.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    members = (
        narrow.withColumn("key", F.xxhash64("set_id"))
        .join(same_set.withColumn("key", F.xxhash64("set_id")), ["key", "set_id"])
        .select("doc_id", "n_shingles", "first_id", F.when(F.col("doc_id") == F.col("first_id"), F.col("firsts")).alias("firsts"))
        .transform(checkpointed)
    )

    # Rows that share one of their first n-grams belong to one block.
    firsts = members.select("doc_id", F.explode("firsts").alias("gram"))
    heads = firsts.groupBy("gram").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
    near = (
        firsts.withColumn("key", F.xxhash64("gram"))
        .join(heads.filter("head < last").withColumn("key", F.xxhash64("gram")), ["key", "gram"])
        .select("doc_id", "head")
    )
    blocks = connected_components(near, "doc_id", "head")
    # Sizes of linked rows differ by a third at most, so a row meets all its
    # partners in the groups of its own size class and of the next one.
    size_class = F.floor(F.log(SIZE_STEP, F.col("n_shingles"))).cast("int")
    sized = (
        members.filter("firsts is not null").select("doc_id", "n_shingles").distinct()
        .join(blocks, F.col("doc_id") == F.col("node"))
        .select("doc_id", "component", F.explode(F.array(size_class, size_class + 1)).alias("size_class"))
        .transform(checkpointed)
    )
    group = ["component", "size_class"]
    tiles = sized.groupBy(*group).agg(F.count("*").alias("n")).filter("n > 1").select(
        *group, F.xxhash64(*group).alias("key"), F.ceil(2 * F.col("n") / TILE).cast("int").alias("n_tiles")
    )
    placed = (
        sized.withColumn("key", F.xxhash64(*group)).join(tiles, ["key", *group])
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("n_tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        # A group of several tiles is multiplied tile by tile, each pair of tiles once.
        .filter("n_tiles = 1 or part <> other")
        .select("doc_id", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
        .transform(checkpointed)
    )
    dealt = may_link.select("doc_id", "n_shingles", "grams").join(placed, "doc_id")
    links = dealt.groupBy("tile").applyInPandas(_multiply, "a bigint, b bigint")
    reached = connected_components(links).withColumnRenamed("node", "first_id")
    found = members.join(reached, "first_id", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "first_id")).alias("component_id")
    )
    return rows.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
