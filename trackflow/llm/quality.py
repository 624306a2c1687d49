"""Text quality learnt from trusted positives and unlabelled text.

Only good texts are labelled by hand; the rest of the web is a mixture.  A linear model over
the shape of a text (which kinds of characters follow each other, how long its words are,
how much of it repeats) is trained on the non-negative estimate of the
positive-unlabelled risk (Kiryo, Niu, du Plessis, Sugiyama, 2017):

    prior * loss(positives, good) + max(0, loss(unlabelled, bad) - prior * loss(positives, bad))

The share of good texts, ``prior``, is estimated from the labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.llm import text
from trackflow.llm.compression_rules import count_rules
from trackflow.llm.learning import Adam, fold, labelled, one_each, scored, sigmoid

#: Positives and unlabelled texts that training looks at, each.
SAMPLE = 8000
#: The score of a text that just passes, and the share of trusted texts that pass.
PASS, TRUSTED_PASS = 0.3, 0.995
#: Kinds of bytes: a-z, A-Z, digits, space, line feed, other white space, bytes over 127, and each
#: group of punctuation that plays its own part in text.
KINDS = 16
_KIND = np.full(256, 15, np.int64)
for _i, _bytes in enumerate((
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\v\f\r", bytes(range(128, 256)),
    b".", b",", b"!?", b"'\"`", b":;-", b"()[]{}", b"<>/=\\", b"#*$%&|@^~_+",
)):
    _KIND[list(_bytes)] = _i
N_FEATURES = KINDS * KINDS + 6


def features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per document: shares of pairs of byte kinds, then sizes and repetition."""
    n = len(bounds) - 1
    kind = _KIND[data]
    pairs = kind[:-1] * KINDS + kind[1:]
    pairs += text.owner(bounds)[: len(pairs)] * KINDS * KINDS
    edges = bounds[1:-1]
    inner = np.ones(len(pairs), bool)
    inner[edges[(edges > 0) & (edges <= len(pairs))] - 1] = False
    shares = np.bincount(pairs[inner], minlength=n * KINDS * KINDS).reshape(n, -1)
    size = np.maximum(np.diff(bounds), 1)
    out = np.empty((n, N_FEATURES), np.float32)
    out[:, : KINDS * KINDS] = np.sqrt(shares / size[:, None])
    counts = count_rules(data, bounds) if len(data) else dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), np.zeros(n))
    words = np.maximum(counts["n_words"], 1)
    lines = np.maximum(text.per_document(data == 10, bounds), 1)
    out[:, -6:] = np.stack((
        np.log1p(counts["n_words"]) / 5, np.minimum(counts["word_chars"] / words, 40) / 10, np.sqrt(counts["n_symbols"] / words),
        np.minimum(counts["n_dup_lines"] / lines, 1), counts["n_repeat_words"] / words, counts["n_words"] < 20,
    ), axis=1)
    return out


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely each text is good."""
        return sigmoid(np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights + self.bias)


def train(good: np.ndarray, mixed: np.ndarray, prior: float, epochs: int = 60, seed: int = 11) -> Model:
    """Minimise the non-negative risk by mini-batches of both samples."""
    rng = np.random.default_rng(seed)
    mean, scale = mixed.mean(axis=0), mixed.std(axis=0) + 0.02
    good, mixed = (np.clip((x - mean) / scale, -8, 8).astype(float) for x in (good, mixed))
    w, b = np.zeros(good.shape[1]), np.zeros(1)
    step = Adam([w, b], 0.01)
    batches = max(1, len(mixed) // 512)
    for _ in range(epochs):
        for p, u in zip(np.array_split(rng.permutation(len(good)), batches), np.array_split(rng.permutation(len(mixed)), batches)):
            if not len(p) or not len(u):
                continue
            p, u = good[p], mixed[u]
            sp, su = sigmoid(p @ w + b), sigmoid(u @ w + b)
            # Logistic loss: its slope in the logit is score - 1 for "good" and score for "bad".
            bad = np.mean(-np.log(1 - su + 1e-12)) - prior * np.mean(-np.log(1 - sp + 1e-12))
            up, uu = prior * (sp - 1) / len(p), np.zeros(len(u))
            if bad >= 0:
                up, uu = up - prior * sp / len(p), su / len(u)
            else:  # the estimate fell below what a risk can be: step back from it
                up, uu = prior * sp / len(p), -su / len(u)
            step.update([p.T @ up + u.T @ uu + 1e-4 * w, np.array([up.sum() + uu.sum()])])
    # Shift scores so that nearly all trusted texts reach PASS.
    low = np.quantile(good @ w, 1 - TRUSTED_PASS)
    return Model(mean, scale, w, float(np.log(PASS / (1 - PASS)) - low))


def share_of_good(good: np.ndarray, mixed: np.ndarray, epochs: int = 30, seed: int = 5) -> float:
    """The class prior: which share of the mixed texts is like the trusted ones.

    One half of both samples trains a model to tell trusted from mixed texts, the other half is
    ranked by it.  Above any score, the mixed texts hold at least their own good ones, so their share
    there, divided by that of the trusted texts, is too high an estimate; it is nearly right
    where few bad texts are left.  The score with the lowest upper bound of that ratio is taken.
    """
    rng = np.random.default_rng(seed)
    mean, scale = mixed.mean(axis=0), mixed.std(axis=0) + 0.02
    good, mixed = (rng.permutation(np.clip((x - mean) / scale, -8, 8).astype(float)) for x in (good, mixed))
    if min(len(good), len(mixed)) < 4:
        return 0.5
    (p, good), (u, mixed) = ((x[::2], x[1::2]) for x in (good, mixed))
    w, b = np.zeros(p.shape[1]), np.zeros(1)
    step = Adam([w, b], 0.01)
    for _ in range(epochs * max(1, len(u) // 512)):
        pp, uu = p[rng.integers(0, len(p), 256)], u[rng.integers(0, len(u), 256)]
        up, un = (sigmoid(pp @ w + b) - 1) / 512, sigmoid(uu @ w + b) / 512
        step.update([pp.T @ up + uu.T @ un + 1e-4 * w, np.array([up.sum() + un.sum()])])
    trusted, others = np.sort(good @ w), np.sort(mixed @ w)
    above = 1 - np.arange(len(trusted)) / len(trusted)
    ratio = (1 - np.searchsorted(others, trusted) / len(others)) / above
    spread = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(trusted)) + 1 / np.sqrt(len(others)))
    return float(ratio[np.argmin(ratio + spread / above)])


def _featured(df: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for _, data, bounds in text.pieces(*text.texts(batch.column("text"))) for r in features(data, bounds)]
            yield pa.RecordBatch.from_pydict({"x": pa.array(rows, pa.binary()), "doc_id": batch.column("doc_id"), "label": batch.column("label")})

    return df.select("text", "doc_id", "label").mapInArrow(run, "x binary, doc_id long, label int")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE) -> Model:
    """Train on at most ``rows`` trusted good texts and as many unlabelled ones, held-out ones left out.

    Labels of bad rows aren't used: the share of good texts is estimated from the two samples.
    Without any good row every text scores 0.5.
    """
    trusted = labelled(docs, labels.where((F.col(label) > 0) & (fold() != 0)), label, rows)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where(fold() != 0)
    web = labelled(docs, ids.withColumn("label", F.lit(0)), "label", rows)
    found = _featured(trusted.select("text", "doc_id", "label").unionByName(web.select("text", "doc_id", "label")))
    found = one_each(found, "doc_id", "label", first="x")
    x = np.frombuffer(b"".join(found["x"]), np.float32).reshape(-1, N_FEATURES)
    good = np.array(found["label"], int) > 0
    if good.all() or not good.any():
        return Model(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    prior = min(max(share_of_good(x[good], x[~good]), 0.02), 0.98)
    return train(x[good], x[~good], prior)


def score(docs: DataFrame, model: Model, carry: list[str] | None = None) -> DataFrame:
    """The ``carry`` columns (default: doc_id) and the score of every row, from its whole text alone.

    Scores run from 0 to 1, higher for better texts.  Null texts count as empty, and an empty
    text is scored like any other.  Repeated rows keep their number.  A carried column
    called ``score`` is replaced.
    """
    return scored(docs, lambda data, bounds: model.score(features(data, bounds)), carry)
