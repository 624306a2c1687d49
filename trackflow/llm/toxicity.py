"""Toxicity of texts by a small convolutional network over hashed words.

Words are lower-cased and cut at ASCII punctuation.  Each one is looked up in two
embedding tables by independent hashes, so two words are confused only if both collide.
Filters over one, two and three words in a row run over the whole text; the strongest
response of each filter, wherever it is, decides.  Everything is plain numpy.

A language is guessed from the words, and each language has its own threshold, found on
training rows that the network didn't see.  Scores are shifted so that 0.5 is that threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackflow.llm import text
from trackflow.llm.learning import Adam, labelled, one_each, scored, sigmoid

WIDTHS = (1, 2, 3)
FILTERS = 12
SLOTS = 1 << 16
HALF = 6
LANGUAGE_SLOTS = 1 << 13
#: Where the two halves of a word's code begin; each is its row in one of the embedding tables.
HALVES = (0, 16)
#: Labelled documents that training looks at.
SAMPLE = 8000

#: Lower-cases A-Z; digits, punctuation and controls become spaces.
_PLAIN = text.LOWER.copy()
_PLAIN[:97] = 32
_PLAIN[65:91] = np.arange(97, 123)
_PLAIN[123:128] = 32


def word_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both table rows of each word in one 32-bit code, and the n + 1 word bounds of the documents."""
    data = _PLAIN[data]
    start, end, edges = text.words(data, bounds)
    h = text.hash_spans(data, start, end)
    return (h & np.uint64(SLOTS - 1) | (h >> np.uint64(32) & np.uint64(SLOTS - 1)) << np.uint64(HALVES[1])).astype(np.uint32), edges


@dataclass
class Network:
    tables: np.ndarray  # (2, SLOTS, HALF)
    filters: list[np.ndarray]  # one (width * 2 * HALF, FILTERS) for each width
    biases: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray
    languages: np.ndarray | None = None  # (LANGUAGE_SLOTS, languages) log-probabilities
    thresholds: np.ndarray | None = None

    def embed(self, h: np.ndarray) -> np.ndarray:
        return np.concatenate([table[h >> shift & (SLOTS - 1)] for table, shift in zip(self.tables, HALVES)], axis=1)

    def pool(self, h: np.ndarray, edges: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The strongest response of each filter in each document, and where it was (-1: nowhere)."""
        n = len(edges) - 1
        pooled = np.zeros((n, len(WIDTHS) * FILTERS), np.float32)
        at = np.full(pooled.shape, -1, np.int64) if where else None
        x = self.embed(h)
        for i, width in enumerate(WIDTHS):
            docs = np.flatnonzero(np.diff(edges) >= width)
            if not len(docs):
                continue
            m = len(h) - width + 1
            part = 2 * HALF
            y = x[:m] @ self.filters[i][:part]
            for j in range(1, width):
                y += x[j : j + m] @ self.filters[i][j * part : (j + 1) * part]
            y += self.biases[i]
            # Windows that reach into the next document don't count.
            for j in range(1, width):
                cross = edges[1:-1] - j
                y[cross[(cross >= 0) & (cross < m)]] = -1
            best = np.maximum.reduceat(y, edges[docs], axis=0)
            columns = slice(i * FILTERS, (i + 1) * FILTERS)
            pooled[docs, columns] = np.maximum(best, 0)
            if where:
                for d, top in zip(docs.tolist(), best):
                    first = y[edges[d] : edges[d + 1] - width + 1].argmax(axis=0) + edges[d]
                    at[d, columns] = np.where(top > 0, first, -1)
        return pooled, at

    def logits(self, h: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return self.pool(h, edges)[0] @ self.out + self.bias[0]

    def language(self, h: np.ndarray, edges: np.ndarray) -> np.ndarray:
        full = np.flatnonzero(np.diff(edges))
        out = np.zeros(len(edges) - 1, np.int64)
        if len(full) and self.languages.shape[1] > 1:
            likely = np.add.reduceat(self.languages[h & (LANGUAGE_SLOTS - 1)], edges[full], axis=0, dtype=np.float64)
            out[full] = likely.argmax(axis=1)
        return out

    def score(self, h: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 is the threshold of the text's language.  A text without words scores 0."""
        shifted = self.logits(h, edges) - self.thresholds[self.language(h, edges)]
        return np.where((np.diff(edges) > 0) & (shifted > -np.inf), sigmoid(shifted.astype(float)), 0.0)


def _log_odds(h: np.ndarray, edges: np.ndarray, y: np.ndarray, shift: int) -> np.ndarray:
    """How much likelier a document with a word of the slot is toxic, from smoothed document counts."""
    slot = (h >> shift & (SLOTS - 1)).astype(np.int64)
    seen = np.unique(text.owner(edges) * SLOTS + slot)
    toxic = y[seen // SLOTS] > 0
    hit, miss = (np.bincount(seen[side] % SLOTS, minlength=SLOTS) for side in (toxic, ~toxic))
    return np.log((hit + 0.5) / (max(1, y.sum()) + 1)) - np.log((miss + 0.5) / (max(1, len(y) - y.sum()) + 1))


def _pick(h: np.ndarray, edges: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [h[edges[d] : edges[d + 1]] for d in docs]
    return np.concatenate([h[:0], *parts]), np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))


def train(h: np.ndarray, edges: np.ndarray, y: np.ndarray, epochs: int = 6, seed: int = 7) -> Network:
    """Fit the network to labelled documents given as word codes."""
    rng = np.random.default_rng(seed)
    tables = rng.normal(0, 0.1, (2, SLOTS, HALF)).astype(np.float32)
    # The first column starts from word statistics, which tells the filters where to look.
    for t, shift in enumerate(HALVES):
        tables[t, :, 0] = np.clip(_log_odds(h, edges, y, shift) / 4, -1, 1)
    filters = [rng.normal(0, 0.2, (w * 2 * HALF, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:: HALF] = np.abs(f[:: HALF]) + 0.3
    net = Network(tables, filters, [np.zeros(FILTERS, np.float32) - 0.1 for _ in WIDTHS], rng.normal(0.2, 0.1, len(WIDTHS) * FILTERS).astype(np.float32), np.array([-2.0], np.float32))
    dense = Adam([*net.filters, *net.biases, net.out, net.bias], 0.01)
    weight = np.where(y > 0, min(10.0, max(1.0, (len(y) - y.sum()) / max(1, y.sum()))) ** 0.5, 1.0)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for docs in np.array_split(order, max(1, len(y) // 64)):
            words, bounds = _pick(h, edges, docs)
            pooled, at = net.pool(words, bounds, where=True)
            error = ((sigmoid(pooled @ net.out + net.bias[0]) - y[docs]) * weight[docs] / len(docs)).astype(np.float32)
            back = error[:, None] * net.out * (at >= 0)
            grads_f, grads_b = [], []
            for i, width in enumerate(WIDTHS):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                d, k = np.nonzero(part)
                spot = at[d, i * FILTERS + k]
                near = words[spot[:, None] + np.arange(width)].ravel()
                x = net.embed(near).reshape(len(d), width * 2 * HALF)
                g = np.zeros_like(net.filters[i])
                np.add.at(g.T, k, part[d, k][:, None] * x)
                grads_f.append(g)
                grads_b.append(part.sum(axis=0))
                pull = (part[d, k][:, None] * net.filters[i][:, k].T).reshape(-1, 2 * HALF)
                for t, shift in enumerate(HALVES):
                    np.add.at(net.tables[t], near >> shift & (SLOTS - 1), -0.5 * pull[:, t * HALF : (t + 1) * HALF])
            dense.update([*grads_f, *grads_b, pooled.T @ error, np.array([error.sum()], np.float32)])
    return net


def _best_threshold(logits: np.ndarray, y: np.ndarray) -> float:
    """The cut with the best F1, in the middle of its gap."""
    order = np.argsort(-logits, kind="stable")
    s, hits = logits[order], np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][s[1:] == s[:-1]] = 0
    best = int(f1.argmax())
    return float((s[best] + s[min(best + 1, len(s) - 1)]) / 2)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE) -> Network:
    """Train and calibrate on at most ``rows`` labelled documents; a quarter of them only sets thresholds.

    Without any labelled row of both kinds every text scores 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [h.tobytes() for _, data, bounds in text.pieces(*text.texts(batch.column("text"))) for h, e in [word_codes(data, bounds)] for h in np.split(h, e[1:-1])]
            yield pa.RecordBatch.from_pydict({"words": pa.array(words, pa.binary()), **{k: batch.column(k) for k in ("doc_id", "lang", "label", "fold")}})

    sample = labelled(docs, labels, label, rows).select("text", "doc_id", "lang", "label", "fold")
    sample = sample.mapInArrow(hashed, "words binary, doc_id long, lang string, label int, fold int")
    found = one_each(sample, "doc_id", first="words")
    h, edges = np.frombuffer(b"".join(found["words"]), np.uint32), np.concatenate(([0], np.cumsum([len(w) // 4 for w in found["words"]], dtype=np.int64)))
    y = (np.array(found["label"], int) > 0).astype(float)
    unseen = np.array(found["fold"], int) == 1
    names = np.array([name or "" for name in found["lang"]], str)
    learn, check = np.flatnonzero(~unseen), np.flatnonzero(unseen)
    if not 0 < y[learn].sum() < len(learn):
        learn = np.arange(len(y))
    net = train(*_pick(h, edges, learn), y[learn])
    kinds = np.unique(names) if len(names) else np.array([""])
    counts = np.stack([np.bincount((_pick(h, edges, np.flatnonzero(names == k))[0] & (LANGUAGE_SLOTS - 1)).astype(np.int64), minlength=LANGUAGE_SLOTS) for k in kinds], axis=1)
    net.languages = np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * LANGUAGE_SLOTS)).astype(np.float32)
    if not 0 < y.sum() < len(y):
        net.thresholds = np.full(len(kinds), np.inf)
        return net
    parts = [_pick(h, edges, docs) for docs in np.array_split(check, len(check) // 64 + 1)]
    logits, guess = (np.concatenate([find(*part) for part in parts]) for find in (net.logits, net.language))
    general = _best_threshold(logits, y[check]) if y[check].sum() else 0.0
    net.thresholds = np.full(len(kinds), general)
    for k in range(len(kinds)):
        own = guess == k
        hits = y[check][own].sum()
        if hits:  # few toxic rows say little, so they only pull the general threshold
            net.thresholds[k] += (_best_threshold(logits[own], y[check][own]) - general) * hits / (hits + 10)
    return net


def score(docs: DataFrame, net: Network, carry: list[str] | None = None) -> DataFrame:
    """The ``carry`` columns (default: doc_id) and the score of every row, from its whole text alone.

    Null and empty texts, and texts without a letter, score 0.  Repeated rows keep their
    number.  A carried column called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)  # of fixed size, about 3 MB
    return scored(docs, lambda data, bounds: shared.value.score(*word_codes(data, bounds)), carry)
