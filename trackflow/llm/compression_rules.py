"""Quality rules from compression: text that packs too well repeats itself, text that hardly packs is noise.

Zstandard ratios (compressed bytes / bytes) are taken over the whole document and over
fixed chunks of it.  Short texts compress less, so each length has its own limits.  The
whole-document ratio catches repetition at any distance; the chunks catch a document
that is sound on average but holds long stretches of filler or noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from trackflow.llm import text

#: (shortest length in bytes, lowest ratio, highest ratio) of an acceptable span.
BANDS = ((0, 0.0, 9.0), (256, 0.42, 1.0), (1024, 0.42, 0.80), (4096, 0.39, 0.75), (16384, 0.37, 0.75))
CHUNK_BYTES = 4096
#: A document fails when more than this part of its chunks is outside the band.
BAD_CHUNKS = 0.25

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunks int, n_chunks int"
)


def _repeats(h: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Make equal hashes of different documents differ, so that one sort finds repeats within each."""
    return h + np.repeat(text.mix(np.arange(1, len(bounds), dtype=np.uint64)), np.diff(bounds))


def count_rules(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The base counts of each document in a piece."""
    start, end, first = text.words(data, bounds)
    solid = ~text.SEPARATOR[data]
    out = {
        "n_words": np.diff(first),
        "word_chars": text.per_document(solid & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": text.per_document(SYMBOL[data], bounds),
    }
    windows = text.roll(text.hash_spans(data, start, end), 8)
    inside = np.flatnonzero(text.whole(first, 8))
    own = windows[inside] + text.mix(text.owner(first)[inside].astype(np.uint64) + np.uint64(1))
    again = inside[text.among(own, text.repeated(own))]
    out["n_repeat_words"] = text.per_document(text.covered(again, 8, len(start)), first)

    # Lines end before a line feed or at the end of their document; only those with a word count.
    breaks = np.flatnonzero(data == 10)
    line_start = np.union1d(bounds[:-1], breaks + 1)
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - (data[line_end - 1] == 10)
    sums = np.concatenate(([0], np.cumsum(solid, dtype=np.int64)))
    full = sums[line_end] > sums[line_start]
    line_start, line_end = line_start[full], line_end[full]
    line_bounds = np.searchsorted(line_start, bounds)
    lines = _repeats(text.hash_spans(data, line_start, line_end), line_bounds)
    _, kept = np.unique(lines, return_index=True)
    later = np.ones(len(lines), bool)
    later[kept] = False
    out["n_dup_lines"] = text.per_document(later, line_bounds)
    return out


def in_band(size: int, ratio: float) -> bool:
    low, high = next((low, high) for least, low, high in reversed(BANDS) if size >= least)
    return low <= ratio <= high


def judge(body: memoryview, packer: zstandard.ZstdCompressor) -> tuple[float, int, int, bool]:
    """Ratio of the whole text, chunks outside their band, chunks, and whether the text passes."""
    size = len(body)
    if not size:
        return 0.0, 0, 0, False
    ratio = len(packer.compress(body)) / size
    if size <= CHUNK_BYTES:
        good = in_band(size, ratio)
        return ratio, int(not good), 1, good
    bad = n = 0
    for at in range(0, size, CHUNK_BYTES):
        at = min(at, size - CHUNK_BYTES)  # the last chunk is a full one that ends with the text
        chunk = body[at : at + CHUNK_BYTES]
        bad += not in_band(CHUNK_BYTES, len(packer.compress(chunk)) / CHUNK_BYTES)
        n += 1
    return ratio, bad, n, in_band(size, ratio) and bad <= BAD_CHUNKS * n


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        data, bounds = text.texts(batch.column("text"))
        for first, part, edges in text.pieces(data, bounds):
            counts = count_rules(part, edges)
            view = memoryview(np.ascontiguousarray(part))
            verdicts = [judge(view[a:b], packer) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            ratio, bad, n, good = (np.array(x) for x in zip(*verdicts))
            words = counts["n_words"]
            failed = (words < 20) | (100 * counts["n_repeat_words"] > 30 * words)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(first, len(words)),
                **{k: counts[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")},
                "base_failed": failed,
                "kept": ~failed & good.astype(bool),
                "ratio": ratio.astype(float),
                "bad_chunks": bad.astype(np.int32),
                "n_chunks": n.astype(np.int32),
            })


def compression_rules(docs: DataFrame) -> DataFrame:
    """Rule counts and the compression verdict of every document (columns ``doc_id``, ``text``).

    One row per input row, repeated rows included.  ``base_failed`` marks texts with under 20
    words, or with over 30% of their words in repeated 8-word windows; those are not kept.
    Null and empty texts count as having no words and fail.  Other columns are ignored.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_judged, SCHEMA)
