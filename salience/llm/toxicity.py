"""Toxicity scores from a small bidirectional recurrent network.

A word enters the network with how strongly it, and each length of its
character n-grams, goes with toxic texts: a test statistic counted over the
training texts. The n-grams carry over to inflected and unseen forms. Gated
recurrent units read a window of words in both directions, attention pools
their states, and a linear layer gives the window's score. A text's score is
that of its worst window, over all overlapping windows of the whole text.

Labels mark whole texts, not windows. Training therefore first takes all
windows of a toxic text as toxic, then only the one that scores highest.
The network is trained in numpy on the driver, on a bounded sample of labelled
rows; the trained weights are a few MB and are sent to the tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salience.llm.decontamination import words_of as ascii_folded_words

WIDTH, STRIDE = 32, 24
HIDDEN = 8
GRAMS = (3, 4, 5, 6)  # lengths of character n-grams
INPUTS = 1 + 2 * len(GRAMS)  # the word, and the mean and maximum of each length
PIECE = 60  # most bytes of a word
BUCKETS = 1 << 18
# Labelled texts used for training, half of them toxic if there are as many.
TRAIN_TEXTS = 2000
TRAIN_CHARS = 40_000_000  # of all these texts together; each is read whole
EPOCH_WINDOWS = 8_000  # drawn anew from all training windows for every epoch
EPOCHS, BATCH, RATE = 5, 256, 0.03
THRESHOLD = 0.7
_KEPT_WORDS = 20_000  # words remembered by a task

_POWERS = np.array([31, 8191, 131071, 524287, 6700417, 27644437], np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of letters, digits and non-ASCII characters.

    Text without spaces makes long runs. They are cut into pieces, which overlap
    so that every n-gram lies whole in one of them.
    """
    words = ascii_folded_words((text or "").lower())
    if max(map(len, words), default=0) <= PIECE:
        return words
    step = PIECE - max(GRAMS) + 1
    return [w[k : k + PIECE] for w in words for k in range(0, max(len(w) - max(GRAMS) + 1, 1), step)]


def bucketed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Buckets of whole words, their starts, and the buckets of n-grams by length.

    N-grams are those of ``<word>``, one for each byte of all words in a row;
    it is -1 where the n-gram would run over the end of its word.
    """
    marked = [b"<" + w + b">" for w in words]
    whole = np.fromiter(map(zlib.crc32, marked), np.int64, len(marked)) % BUCKETS
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(marked) + bytes(max(GRAMS)), np.uint8).astype(np.uint64) + np.uint64(1)
    n_bytes = len(data) - max(GRAMS)
    room = np.repeat(ends, sizes) - np.arange(n_bytes)
    grams = []
    for n in GRAMS:
        code = sum(data[k : k + n_bytes] * _POWERS[k] for k in range(n)) * np.uint64(0x9E3779B97F4A7C15)
        grams.append(np.where(room >= n, (code >> np.uint64(40)).astype(np.int64) % BUCKETS, -1))
    return whole, ends - sizes, grams


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Vocabulary(dict):
    """Numbers for words, from 1; 0 stands for no word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


def windows_of(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of word numbers (one per column), and the text of each window."""
    starts = [range(0, max(len(t) - WIDTH + STRIDE, 1), STRIDE) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    flat = np.array([w for t in texts for w in t] + [0] * WIDTH, np.int32)
    offset = np.cumsum([0] + [len(t) for t in texts])
    first = np.array([o + s for o, own in zip(offset, starts) for s in own])
    at = first + np.arange(WIDTH)[:, None]
    return np.where(at < offset[owner + 1], flat[np.minimum(at, len(flat) - 1)], 0), owner


class Network:
    """The weights, with forward and backward passes over a block of windows."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.w = {
            "in": draw(INPUTS, 6 * HIDDEN, scale=0.4), "bias": np.zeros(6 * HIDDEN, np.float32),
            "ahead": draw(HIDDEN, 3 * HIDDEN, scale=0.3), "back": draw(HIDDEN, 3 * HIDDEN, scale=0.3),
            "look": draw(2 * HIDDEN, scale=0.3), "out": draw(2 * HIDDEN, scale=0.3), "base": np.zeros(1, np.float32),
        }
        self.evidence = np.zeros(BUCKETS + 1, np.float32)
        self.scale, self.shift = 1.0, 0.0

    def weigh(self, texts: list[list[bytes]], labels: np.ndarray) -> None:
        """Set how strongly words and n-grams go with toxic texts, counting each once a text."""
        counts = np.zeros((2, BUCKETS + 1))
        for words, label in zip(texts, labels):
            if words:
                whole, _, grams = bucketed(sorted(set(words)))
                counts[int(label), np.unique(np.concatenate([whole, *grams]))] += 1
        n = np.maximum(np.bincount(labels.astype(int), minlength=2), 1)[:, None]
        both = counts.sum(0) / n.sum()
        spread = np.sqrt(both * (1 - both) * (1 / n).sum()) + 1e-9
        # One or two texts prove nothing, however few there are.
        excess = counts[1] / n[1] - counts[0] / n[0] - 1.5 / n[1]
        self.evidence = np.clip(excess / spread / 4, 0, 3).astype(np.float32)
        self.evidence[-1] = 0  # where there is no n-gram

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """Input vectors of words."""
        whole, starts, grams = bucketed(words)
        out = np.empty((len(words), INPUTS), np.float32)
        out[:, 0] = self.evidence[whole]
        for k, gram in enumerate(grams):
            evidence = self.evidence[gram]
            out[:, 2 * k + 1] = np.add.reduceat(evidence, starts) / np.maximum(np.add.reduceat(gram >= 0, starts, dtype=np.int64), 1)
            out[:, 2 * k + 2] = np.maximum.reduceat(evidence, starts)
        return out

    def gates(self, x: np.ndarray) -> np.ndarray:
        """What each word adds to the gates; row 0 is for no word."""
        return np.vstack([np.zeros((1, 6 * HIDDEN), np.float32), x @ self.w["in"] + self.w["bias"]])

    def _run(self, gates: np.ndarray, real: np.ndarray, u: np.ndarray, keep: list | None) -> np.ndarray:
        h, out = np.zeros((gates.shape[1], HIDDEN), np.float32), np.empty((*gates.shape[:2], HIDDEN), np.float32)
        for t in range(len(gates)):
            state = h @ u
            zr = _sigmoid(gates[t, :, : 2 * HIDDEN] + state[:, : 2 * HIDDEN])
            z, r, s = zr[:, :HIDDEN], zr[:, HIDDEN:], state[:, 2 * HIDDEN :]
            n = np.tanh(gates[t, :, 2 * HIDDEN :] + r * s)
            if keep is not None:
                keep.append((h, z, r, s, n))
            h = (n + z * (h - n)) * real[t]
            out[t] = h
        return out

    def logits(self, windows: np.ndarray, gates: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The score of every window before calibration."""
        real = (windows > 0)[:, :, None].astype(np.float32)
        g = gates[windows]
        saved = ([], []) if keep is not None else (None, None)
        ahead = self._run(g[:, :, : 3 * HIDDEN], real, self.w["ahead"], saved[0])
        back = self._run(g[::-1, :, 3 * HIDDEN :], real[::-1], self.w["back"], saved[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        look = np.exp(np.clip(states @ self.w["look"], -30, 30)) * real[:, :, 0]
        look /= np.maximum(look.sum(0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", look, states)
        if keep is not None:
            keep.update(real=real, saved=saved, states=states, look=look, pooled=pooled)
        return pooled @ self.w["out"] + self.w["base"]

    def gradient(self, windows: np.ndarray, x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> dict:
        """Gradient of the weighted log loss over windows of words with inputs ``x``."""
        kept: dict = {}
        error = ((_sigmoid(self.logits(windows, self.gates(x), kept)) - toxic) * weight).astype(np.float32)
        look, states, pooled = kept["look"], kept["states"], kept["pooled"]
        d_pooled = error[:, None] * self.w["out"]
        d_look = look * np.einsum("tbh,bh->tb", states - pooled, d_pooled)
        d_states = look[:, :, None] * d_pooled + d_look[:, :, None] * self.w["look"]
        grad = {"out": error @ pooled, "base": error.sum(keepdims=True), "look": np.einsum("tb,tbh->h", d_look, states)}
        seen = np.vstack([np.zeros((1, INPUTS), np.float32), x])[windows]
        d_bias, d_weights = [], []
        for k, name in enumerate(("ahead", "back")):
            turn = slice(None, None, -1 if k else 1)
            d_out, real, u = d_states[turn, :, k * HIDDEN : (k + 1) * HIDDEN], kept["real"][turn], self.w[name]
            d_u, d_h = np.zeros_like(u), np.zeros((windows.shape[1], HIDDEN), np.float32)
            d_in = np.empty((*windows.shape, 3 * HIDDEN), np.float32)
            for t in range(len(windows) - 1, -1, -1):
                h, z, r, s, n = kept["saved"][k][t]
                d_h = (d_h + d_out[t]) * real[t]
                d_n = d_h * (1 - z) * (1 - n * n)
                d_z, d_r = d_h * (h - n) * z * (1 - z), d_n * s * r * (1 - r)
                d_in[t] = np.hstack([d_z, d_r, d_n])
                d_state = np.hstack([d_z, d_r, d_n * r])
                d_u += h.T @ d_state
                d_h = d_h * z + d_state @ u.T
            grad[name] = d_u
            # Rows of no word have a gradient of zero.
            d_weights.append(seen[turn].reshape(-1, INPUTS).T @ d_in.reshape(-1, 3 * HIDDEN))
            d_bias.append(d_in.sum((0, 1)))
        return grad | {"in": np.hstack(d_weights), "bias": np.hstack(d_bias)}

    def score(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * worst + self.shift, -30, 30)))


def _logits(network: Network, windows: np.ndarray, gates: np.ndarray) -> np.ndarray:
    parts = [network.logits(windows[:, k : k + 1024], gates) for k in range(0, windows.shape[1], 1024)]
    return np.concatenate(parts)


def _worst(network: Network, texts: list[list[int]], gates: np.ndarray) -> np.ndarray:
    """The largest logit among the windows of each text."""
    windows, owner = windows_of(texts)
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, owner, _logits(network, windows, gates))
    return worst


def train(rows: list[tuple[str | None, int]], seed: int = 5) -> Network:
    """A network for ``(text, toxic)`` rows."""
    network, rng, vocabulary = Network(seed), np.random.default_rng(seed), Vocabulary()
    words = [words_of(text) for text, _ in rows]
    texts = [[vocabulary[w] for w in own] for own in words]
    labels = np.array([label for _, label in rows], np.float32)
    if not vocabulary or not 0 < labels.sum() < len(labels):
        return network
    network.weigh(words, labels)
    x = network.inputs(list(vocabulary))
    windows, owner = windows_of(texts)
    toxic = labels[owner] > 0
    first, second = ({k: np.zeros_like(v) for k, v in network.w.items()} for _ in range(2))
    logits, step = np.zeros(len(owner)), 0
    for epoch in range(EPOCHS):
        if epoch:
            logits[toxic] = _logits(network, windows[:, toxic], network.gates(x))
        order = np.lexsort((logits, owner))
        top = np.zeros(len(owner), bool)
        top[order[np.r_[owner[order][1:] != owner[order][:-1], True]]] = True
        groups = [np.flatnonzero(toxic & (top | (epoch < 1))), np.flatnonzero(~toxic)]
        # Half of the windows are toxic. Every text is as likely, however many windows it has.
        share = [1 / np.bincount(owner[g])[owner[g]] for g in groups]
        chosen = np.concatenate([rng.choice(g, EPOCH_WINDOWS // 2, p=w / w.sum()) for g, w in zip(groups, share) if len(g)])
        for part in np.split(rng.permutation(chosen), range(BATCH, len(chosen), BATCH)):
            numbers, places = np.unique(np.append(windows[:, part], 0), return_inverse=True)
            own = places[:-1].reshape(WIDTH, -1)
            grad = network.gradient(own, x[numbers[1:] - 1], toxic[part], np.full(len(part), 1 / len(part)))
            step += 1
            for name, g in grad.items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                rate = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                network.w[name] -= (rate * first[name] / (np.sqrt(second[name]) + 1e-7)).astype(np.float32)
    _calibrate(network, _worst(network, texts, network.gates(x)), labels)
    return network


def _calibrate(network: Network, x: np.ndarray, y: np.ndarray) -> None:
    """Fit the logistic curve from a text's worst window to its label."""
    if 0 < y.sum() < len(y):
        center, a, b = (np.median(x[y > 0]) + np.median(x[y == 0])) / 2, 1.0, 0.0
        for _ in range(500):
            p = 1 / (1 + np.exp(-np.clip(a * (x - center) + b, -30, 30)))
            a = max(a - 0.5 * (np.mean((p - y) * (x - center)) + 0.01 * (a - 1)), 0.05)
            b -= 0.5 * (np.mean(p - y) + 0.01 * b)
        network.scale, network.shift = float(a), float(b - a * center)


def training_rows(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    limit: int = TRAIN_TEXTS,
) -> list[tuple]:
    """At most ``limit`` labelled texts, in an order that depends on ids only.

    Each text is whole, as any part of it may be the toxic one. Very long texts
    leave room for fewer: once half of ``TRAIN_CHARS`` is reached for a label,
    no more texts with it are taken.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("toxic"))
    order = F.xxhash64(id_col)
    chosen = [known.filter(F.col("toxic") == y).orderBy(order, id_col).limit(limit // 2) for y in (1, 0)]
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), id_col)
    before = Window.partitionBy("toxic").orderBy("o", id_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = texts.select("text", "toxic", order.alias("o"), id_col).withColumn("before", F.sum(F.length("text")).over(before))
    kept = rows.filter(F.coalesce("before", F.lit(0)) < TRAIN_CHARS // 2)
    return [(r["text"], r["toxic"]) for r in kept.orderBy("o", id_col).collect()]


def score_toxicity(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``.

    ``score`` runs from 0 to 1 and ``predicted`` is 1 from 0.7 on. Null and
    empty texts get the score of a window without words. Only the text is
    looked at; repeated rows get equal scores.
    """
    trained = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, vocabulary = trained.value, Vocabulary()
        gates = network.gates(np.empty((0, INPUTS), np.float32))
        for batch in batches:
            scores: list[np.ndarray] = []
            for low in range(0, len(batch), 256):
                if len(vocabulary) > _KEPT_WORDS:
                    vocabulary, gates = Vocabulary(), gates[:1]
                texts = [[vocabulary[w] for w in words_of(t.as_py())] for t in batch["text"][low : low + 256]]
                new = list(islice(vocabulary, len(gates) - 1, None))
                if new:
                    gates = np.vstack([gates, network.gates(network.inputs(new))[1:]])
                scores.append(network.score(_worst(network, texts, gates)))
            every = np.concatenate(scores) if scores else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(every, pa.float64()), pa.array((every >= THRESHOLD).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
