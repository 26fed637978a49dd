"""Token counts under a unigram tokenizer, without producing the tokens.

The best segmentation of a text is the one whose pieces have the largest sum
of scores. An Aho-Corasick automaton lists every vocabulary piece that ends at
each character, and dynamic programming carries the best score and its number
of pieces only. Ties go to the earliest start, as in the tokenizer, and a
character without a piece counts as its UTF-8 bytes.

Pieces hold word marks (U+2581, for the spaces before a word) at their start
only, so words with the spaces before them are segmented one by one, and each
task remembers the counts of those it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
_WORD = re.compile(f"{MARK}+[^{MARK}]*")
_KEPT_WORDS = 300_000  # counts remembered by a task


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a model file, without its control and byte pieces."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return [
        (model.id_to_piece(i), model.get_score(i))
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]


class TokenCounter(dict):
    """Counts of words, each computed when it is first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - 10.0

    def __missing__(self, word: str) -> int:
        if len(self) > _KEPT_WORDS:
            self.clear()
        ending: list[list] = [[] for _ in word]
        for end, piece in self.pieces.iter(word):
            ending[end].append(piece)
        scores, counts = [0.0], [0]
        for end, char in enumerate(word):
            best, count, single = None, 0, False
            for length, score in sorted(ending[end], reverse=True):  # the longest piece first
                total = scores[end + 1 - length] + score
                if best is None or total > best:
                    best, count = total, counts[end + 1 - length] + 1
                single = single or length == 1
            if not single and (best is None or scores[end] + self.unknown > best):
                best = scores[end] + self.unknown
                count = counts[end] + len(char.encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(count)
        self[word] = counts[-1]
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text; a word mark stands before it and for every space in it."""
        if not text:
            return 0
        return sum(map(self.__getitem__, _WORD.findall(MARK + text.replace(" ", MARK))))


def count_tokens(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs``.

    ``model_file`` is a sentencepiece model on the machine that calls this
    function; its pieces and scores are sent to the tasks. Null and empty
    texts have no tokens. Other columns are ignored, and repeated rows are
    counted one by one.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary.value)
        for batch in batches:
            counts = [counter.count(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens bigint")
