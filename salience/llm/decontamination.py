"""Benchmark decontamination by Wu-Manber search over words.

The words of a benchmark item give windows of 13 consecutive words, or one
shorter window when the item has fewer. The windows of one length are searched
together. A text is read at the end of a would-be window: the last two words
there (the block) look up in a shift table how far the next possible window
end is, and most positions are jumped over. Only a block that ends a window
has shift 0; its bucket holds the windows to compare word by word.

Documents stream through Arrow batches and are never shuffled. The benchmark
is broadcast in blocks of bounded size, and every document is searched for all
of them, so a benchmark of any size can be used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salience.plans.workspace import checkpointed

WINDOW = 13
# Words of benchmark text in one broadcast block; about 20 MB in a worker.
BLOCK_WORDS = 200_000
# A document is contaminated when at least one word in 20 is hit.
HIT_SHARE = 20

# Lower-cases A-Z and turns every ASCII byte but letters and digits into a space.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """Words: runs of ASCII letters and digits and of all non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class WindowSearch:
    """Wu-Manber tables for windows of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = {}

    def add(self, window: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            key, shift = window[end - self.block : end], self.length - end
            self.shifts[key] = min(shift, self.shifts.get(key, shift))
        bucket = self.buckets.setdefault(window[self.length - self.block :], {})
        bucket.setdefault(window, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Every occurrence: the place of its first word, and the items it is from."""
        length, block, shifts = self.length, self.block, self.shifts
        free = length - block + 1
        end, last = length, len(words)
        while end <= last:
            key = tuple(words[end - block : end])
            shift = shifts.get(key, free)
            if shift:
                end += shift
                continue
            items = self.buckets[key].get(tuple(words[end - length : end]))
            if items:
                yield end - length, items
            end += 1


def searches_for(items: list[tuple]) -> list[WindowSearch]:
    """Search tables for ``(item_id, text)`` rows, one for each window length."""
    by_length: dict[int, WindowSearch] = {}
    for item, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        if length:
            search = by_length.setdefault(length, WindowSearch(length))
            for start in range(len(words) - length + 1):
                search.add(tuple(words[start : start + length]), None if item is None else str(item))
    return list(by_length.values())


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple]]:
    """The benchmark rows in lists of bounded size; an item longer than that is a list of its own."""
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        n = len(words_of(text))
        if block and size + n > block_words:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += n
    if block:
        yield block


def _search(block: list[tuple]):
    """Arrow function that adds the spans and items found in one block of the benchmark."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = searches_for(block.value)
        for batch in batches:
            spans, found = batch["spans"].to_pylist(), batch["items"].to_pylist()
            for k, text in enumerate(batch["text"]):
                words, items = words_of(text.as_py()), set()
                for search in searches:
                    for start, names in search.find(words):
                        if len(spans[k]) > 1 and spans[k][-2] <= start <= spans[k][-1]:
                            spans[k][-1] = max(spans[k][-1], start + search.length)
                        else:
                            spans[k] += [start, start + search.length]
                        items |= names
                found[k] = sorted({*found[k], *(x for x in items if x is not None)})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array(spans, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "text", "spans", "items"],
            )

    return scan


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_hit, digests = [], [], []
        for text, spans, items in zip(batch["text"], batch["spans"], batch["items"].to_pylist()):
            hit = np.zeros(len(words_of(text.as_py())), dtype=bool)
            for start, end in np.array(spans.as_py(), dtype=int).reshape(-1, 2):
                hit[start:end] = True
            n_words.append(len(hit))
            n_hit.append(int(hit.sum()))
            digests.append(hashlib.sha256(",".join(items).encode()).hexdigest())
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_hit": n_hit,
                "n_items": pa.array([len(x) for x in batch["items"]], pa.int64()),
                "items_sha256": digests,
                "contaminated": [n > 0 and HIT_SHARE * n >= m for n, m in zip(n_hit, n_words)],
            }
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """How much of every document is benchmark text; one row per row of ``docs``.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``:
    a word is hit when any occurrence of a window covers it, and a document is
    contaminated when at least a twentieth of its words is. ``items_sha256``
    is the digest of the ids of all items found, sorted as strings and joined
    by commas. Null or empty texts have no words and are clean. Items without
    words are never found; an item without an id hits words but is not listed.

    A benchmark of up to ``block_words`` words takes one pass. A larger one
    takes a pass for each block, with the rows checkpointed in between.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.array().cast("array<int>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    for k, block in enumerate(_blocks(benchmark.select(item_col, item_text_col), block_words)):
        rows = rows.transform(checkpointed) if k else rows
        rows = rows.mapInArrow(
            _search(spark.sparkContext.broadcast(block)),
            f"doc_id {id_type}, text string, spans array<int>, items array<string>",
        )
    return rows.mapInArrow(
        _summary,
        f"doc_id {id_type}, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    )
