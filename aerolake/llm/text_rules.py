"""Rules on the shape of a text, and how much it resembles trusted text by hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import Texts, mix, ngram_hashes, slices, span_hashes, spans, words_of

BUCKETS = 1 << 16
LETTERS = 4  # bytes per n-gram
SMOOTHING = 0.01
SUMMED_BYTES = 1 << 21  # text whose ratios run through one sum; the last digits of a ratio depend on it
KEEP_FROM = -0.5  # mean log-likelihood ratio per n-gram below which a text is rejected

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_WORD_START = (np.arange(256) & 0xC0) != 0x80  # every byte but the continuation bytes of UTF-8

# Letters and digits as their kind, for n-grams that describe how a text is written, not what it says.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a") : ord("z") + 1] = ord("a")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("0") : ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")


def kind_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of three character kinds."""
    return buckets_of(texts, _KIND[texts.data], 3)


def buckets_of(texts: Texts, data: np.ndarray | None = None, letters: int = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of a slice, and the first n-gram of each row (with the end appended)."""
    data = (texts.data if data is None else data).astype(np.uint64)
    count = max(0, len(data) - letters + 1)
    code = np.zeros(count, dtype=np.uint64)
    for k in range(letters):
        code = code * np.uint64(257) + data[k : k + count]
    inside = np.ones(count, dtype=bool)
    for end in texts.bounds[1:-1]:
        inside[max(0, end - letters + 1) : end] = False
    kept = np.flatnonzero(inside)
    return (mix(code[kept]) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(kept, texts.bounds)


def _row_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[at[1:]] - sums[at[:-1]]


def bucket_counts(texts: DataFrame) -> DataFrame:
    """Number of n-grams per bucket over all texts: columns ``bucket``, ``count``. At most ``BUCKETS`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(buckets_of(part)[0], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": some, "count": total[some]})

    return texts.select("text").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))


def likelihood_ratios(trusted: DataFrame, corpus: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's probability in the trusted texts and in the corpus.

    The trusted shares are mixed with ``SMOOTHING`` of the corpus's own, which bounds the ratio of n-grams that no trusted
    text has, whatever the size of either side.
    """
    shares = []
    for texts in (trusted, corpus):
        counts = np.zeros(BUCKETS)
        found = bucket_counts(texts).toPandas()
        counts[found["bucket"].to_numpy(np.int64)] = found["count"].to_numpy(np.int64)
        shares.append(counts / max(counts.sum(), 1))
    if not shares[0].any():
        return np.zeros(BUCKETS)
    ratio = np.divide(shares[0], shares[1], out=np.ones(BUCKETS), where=shares[1] > 0)
    return np.log((1 - SMOOTHING) * ratio + SMOOTHING)


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a 3-word window which the text holds more than once."""
    windows = ngram_hashes(hashes, 3)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def judge_texts(documents: DataFrame, trusted: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Takes ``doc_id`` and ``text``; ``trusted`` holds texts of the wanted kind. Returns per row ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``ratio`` and ``kept``.

    Two multinomials over hashed character n-grams are counted: one over the trusted texts, one over all
    documents. ``ratio`` is the mean log-likelihood ratio of a text's n-grams under the two, so it does not grow with
    length. A text is kept from ``keep_from`` on, if it also passes the base rules: 50 words or more, and at
    most half of them in repeated 3-word windows.

    Null, empty and blank texts have no words and fail. Repeated rows get equal results. Without trusted texts
    every ratio is 0. Texts are processed whole.
    """
    ratios = documents.sparkSession.sparkContext.broadcast(likelihood_ratios(trusted, documents))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), SUMMED_BYTES):
                words = words_of(part)
                letters = np.zeros(len(part.data), dtype=np.int8)
                np.add.at(letters, words.starts, 1)
                np.subtract.at(letters, words.ends[words.ends < len(letters)], 1)
                in_word = np.cumsum(letters, dtype=np.int8).astype(bool)
                line_starts, line_ends = spans(part.data != 0x0A, part.bounds)
                lines = span_hashes(part.data, line_starts, line_ends)
                full = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
                line_at = np.searchsorted(line_starts, part.bounds)
                buckets, at = buckets_of(part)
                sums = _row_sums(ratios.value[buckets], at)
                dup_lines, repeats = [], []
                for row in range(part.rows):
                    own = lines[line_at[row] : line_at[row + 1]][full[line_at[row] : line_at[row + 1]]]
                    dup_lines.append(len(own) - len(np.unique(own)))
                    repeats.append(_repeated_words(words.hashes[words.at[row] : words.at[row + 1]]))
                count, repeats = np.diff(words.at), np.array(repeats, dtype=np.int64)
                failed = (count < 50) | (100 * repeats > 50 * count)
                ratio = sums / np.maximum(np.diff(at), 1)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(part.first, part.rows),
                        "n_words": count,
                        "word_chars": _row_sums(in_word & _WORD_START[part.data], part.bounds),
                        "n_symbols": _row_sums(_SYMBOLS[part.data], part.bounds),
                        "n_dup_lines": np.array(dup_lines, dtype=np.int64),
                        "n_repeat_words": repeats,
                        "base_failed": failed,
                        "ratio": ratio,
                        "kept": ~failed & (ratio >= keep_from),
                    }
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        judge,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, ratio double, kept boolean",
    )
