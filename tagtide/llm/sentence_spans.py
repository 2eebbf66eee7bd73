"""Deduplicate passages by hashing a sliding window (span) of consecutive sentences.

A span starts at every sentence. Only span hashes and positions are shuffled to find each span's
first occurrence; sentences covered by any later occurrence are then removed from their texts.

Transcripts, tables and run-on prose have sentences so long that a copied passage may not contain a
whole span. Only in those passages, extra spans start at content-defined word positions.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tagtide.functions.reuse import with_pushdown_barrier
from tagtide.llm.batches import returning_memory, split_batches
from tagtide.llm.rows import DOCUMENT_KEYS, field, unwrap_rows, wrap_documents
from tagtide.operators.skew import find_hot_keys_from_counts, salted_join
from tagtide.sources.scratch import materialize, drop_materialized

# A sentence ends at a line break, an ASCII terminator followed by whitespace, or a CJK terminator.
_SENTENCE = re.compile(
    r"""(?=.)(?:[^.!?。！？\n]++|[.!?](?!["'”’)\]]*+\s))*+(?:[.!?]["'”’)\]]*+|[。！？]++)?\s*+""",
    re.DOTALL,
)
# A word's rank is the sum of these values over its bytes and trailing space.
_BYTE_RANKS = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_PASSAGE_BATCH_SIZE = 2**16
# 96 bits in total, enough to make span hash collisions negligible in any corpus.
_HASH_COLUMNS = ["hash", "check"]
_DIGEST_DTYPE = np.dtype([("hash", "<i8"), ("check", "<i4"), ("unused", "<i4")])
_RANGE_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("n", pa.int64()), ("ranges", pa.list_(_RANGE_TYPE))]
)


@dataclass(frozen=True)
class SpanSize:
    """Size thresholds that define a span.

    A span is the shortest sequence of sentences that reaches both ``sentences`` and ``words``, or
    reaches ``long_words``. The word thresholds exclude short stock phrases and allow one or two
    very long sentences to form a span. A copy of ``passage_words`` words with the same line breaks
    is always detected, even if it starts or ends mid-sentence.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 30
    passage_words: int = 50

    def __post_init__(self) -> None:
        if (
            min(self.sentences, self.words) < 1
            or not 0 < self.long_words <= self.passage_words
        ):
            raise ValueError(
                "Sizes must be at least 1, and long_words at most passage_words"
            )

    def spans(self, word_counts: Sequence[int]) -> np.ndarray:
        """Return the ``(start, stop)`` sentence indices of the span at each non-empty sentence."""
        word_offsets = _counts_to_offsets(word_counts)
        starts = np.flatnonzero(word_counts)
        min_stops = word_offsets.searchsorted(word_offsets[starts] + self.words)
        long_stops = word_offsets.searchsorted(word_offsets[starts] + self.long_words)
        stops = np.minimum(np.maximum(starts + self.sentences, min_stops), long_stops)
        return np.column_stack([starts, stops])[stops < len(word_offsets)]

    def run_on_spans(
        self, spans: np.ndarray, ranks: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return ``(start, stop)`` word indices of spans for passages containing none of ``spans``.

        ``ranks`` and ``ends`` hold each word's rank and the end index of its text. Each passage
        gets a span of ``long_words`` words, starting at the lowest-ranked word where one fits.
        Every copy of the passage selects the same word, as do most overlapping passages
        (Schleimer et al., "Winnowing", 2003).
        """
        n_words = len(ranks)
        window_size = self.passage_words - self.long_words + 1
        next_stop = np.append(spans[:, 1], n_words).repeat(
            np.diff(np.r_[0, spans[:, 0], n_words])
        )
        uncovered = np.flatnonzero(
            np.arange(n_words) + self.passage_words <= np.minimum(next_stop, ends)
        )
        selected = np.zeros(n_words, bool)
        for offset in range(0, len(uncovered), _PASSAGE_BATCH_SIZE):
            starts = uncovered[offset : offset + _PASSAGE_BATCH_SIZE]
            selected[
                starts + sliding_window_view(ranks, window_size)[starts].argmin(axis=1)
            ] = True
        return np.flatnonzero(selected)[:, None] + [0, self.long_words]


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so they concatenate to the input."""
    return _SENTENCE.findall(text)


def remove_repeated_spans(
    documents: DataFrame, size: SpanSize = SpanSize()
) -> DataFrame:
    """Remove spans from ``text`` that occur earlier in the same document or in one with a lower id.

    Matching ignores case and spacing, and only words inside a duplicate span are removed. Adds
    ``n_removed``, the number of sentences fully or partly removed, and ``removed``, the removed
    ``(start, end)`` code point ranges in the original text. Null, empty and duplicate-free texts
    are unchanged. Rows that share a ``doc_id`` are not deduplicated against each other.
    """
    wrapped = wrap_documents(documents)
    text = F.make_valid_utf8(field("text"))
    spans = materialize(
        _hash_spans(wrapped.select(*DOCUMENT_KEYS, text.alias("text")), size)
    )
    distinct_spans = spans.where(~F.col("again"))
    span_cols = [*DOCUMENT_KEYS, "start", "stop"]
    span_counts = distinct_spans.groupBy(*_HASH_COLUMNS).agg(
        F.min("id").alias("first_id"), F.count("*").alias("count")
    )
    repeated = materialize(span_counts.where(F.col("count") > 1))
    hot_keys = find_hot_keys_from_counts(repeated, _HASH_COLUMNS, "count")
    matched = salted_join(
        distinct_spans, repeated.hint("shuffle_hash"), _HASH_COLUMNS, hot=hot_keys
    )
    cross_doc_duplicates = matched.where(F.col("id") != F.col("first_id"))
    duplicates = cross_doc_duplicates.select(*span_cols).union(
        spans.where("again").select(*span_cols)
    )
    ranges_agg = F.collect_set(F.array("start", "stop")).alias("cuts")
    removals = materialize(duplicates.groupBy(*DOCUMENT_KEYS).agg(ranges_agg))
    drop_materialized(spans, repeated)

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text.as_py(), ranges.as_py())
                for text, ranges in zip(texts, spans)
            ],
            _REMOVAL_RESULT_TYPE,
        )

    joined = wrapped.join(removals.hint("shuffle_hash"), DOCUMENT_KEYS, "left")
    # Only send texts with spans to remove to the Python worker.
    affected_text = F.when(F.col("cuts").isNotNull(), text)
    return unwrap_rows(
        joined.withColumn(
            "cut", with_pushdown_barrier(remove_spans_udf(affected_text, "cuts"))
        ),
        text=F.coalesce("cut.text", field("text")),
        n_removed=F.col("cut.n"),
        removed=F.col("cut.ranges"),
    )


def _hash_spans(texts: DataFrame, size: SpanSize) -> DataFrame:
    """Return one row per distinct span of a text, plus one flagged ``again`` per repeated range."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, ranges, hashes = _extract_spans(
            [text or "" for text in batch["text"].to_pylist()], size
        )
        order = np.lexsort((hashes["check"], hashes["hash"], rows))
        current = order[1:]
        previous = order[:-1]
        is_repeat = np.zeros(len(rows), bool)
        is_repeat[current] = (rows[current] == rows[previous]) & (
            hashes[current] == hashes[previous]
        )
        # Merge consecutive repeats that overlap or touch into a single row.
        keep_mask = np.ones(len(rows), bool)
        overlaps = (rows[1:] == rows[:-1]) & (ranges[1:, 0] <= ranges[:-1, 1])
        keep_mask[1:] = ~(is_repeat[1:] & is_repeat[:-1] & overlaps)
        stops = np.maximum.reduceat(ranges[:, 1], np.flatnonzero(keep_mask))
        columns = {name: batch[name].take(rows[keep_mask]) for name in DOCUMENT_KEYS}
        columns |= {name: hashes[name][keep_mask] for name in _HASH_COLUMNS}
        columns |= {
            "start": ranges[keep_mask, 0],
            "stop": stops,
            "again": is_repeat[keep_mask],
        }
        return pa.record_batch(columns)

    return texts.mapInArrow(
        returning_memory(lambda batches: map(hash_batch, split_batches(batches))),
        "id BIGINT, version BIGINT, hash BIGINT, check INT, start INT, stop INT, again BOOLEAN",
    )


def _extract_spans(
    texts: list[str], size: SpanSize
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index, word range within that text, and digest, in text order."""
    sentences, word_counts, text_ids = [], [], []
    for row, text in enumerate(texts):
        for words in filter(
            None, map(str.split, map(str.lower, split_sentences(text)))
        ):
            sentences.append(" ".join(words))
            word_counts.append(len(words))
            text_ids.append(row)
    normalized = " ".join([*sentences, ""]).encode()
    text_ids = np.array(text_ids, int)
    byte_values = np.frombuffer(normalized, np.uint8)
    word_offsets = _counts_to_offsets(word_counts)
    byte_offsets = np.append(0, np.flatnonzero(byte_values == ord(" ")) + 1)
    ranks = np.add.reduceat(
        _BYTE_RANKS[byte_values], byte_offsets[:-1], dtype=np.uint32
    )
    bounds = word_offsets[text_ids.searchsorted(np.arange(len(texts) + 1))]

    base_spans = size.spans(word_counts)
    base_spans = word_offsets[
        base_spans[text_ids[base_spans[:, 0]] == text_ids[base_spans[:, 1] - 1]]
    ]
    spans = np.vstack(
        [
            base_spans,
            size.run_on_spans(base_spans, ranks, bounds[1:].repeat(np.diff(bounds))),
        ]
    )
    spans = spans[np.unique(spans @ [len(byte_offsets), 1], return_index=True)[1]]
    digests = [
        xxhash.xxh3_128_digest(normalized[a:b])
        for a, b in zip(*byte_offsets[spans].T.tolist())
    ]
    rows = bounds.searchsorted(spans[:, 0], side="right") - 1
    ranges = (spans - bounds[rows, None]).astype(np.int32)
    return rows, ranges, np.frombuffer(b"".join(digests), _DIGEST_DTYPE)


def _counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    return np.append(0, np.cumsum(counts, dtype=int))


def _remove_spans(text: str | None, spans: list[list[int]] | None) -> tuple:
    """Return the text without ``spans``, the affected sentence count, and the removed ranges."""
    if text is None:
        return None, 0, []
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    sentences = split_sentences(text)
    char_offsets = [0, *accumulate(map(len, sentences))]
    word_offsets = [0, *accumulate(map(len, map(str.split, sentences)))]

    @cache
    def get_word_starts(sentence_idx: int) -> list[int]:
        return [word.start() for word in re.finditer(r"\S+", sentences[sentence_idx])]

    def get_char_offset(word_idx: int) -> int:
        sentence_idx = bisect_right(word_offsets, word_idx) - 1
        local_idx = word_idx - word_offsets[sentence_idx]
        return char_offsets[sentence_idx] + (
            get_word_starts(sentence_idx)[local_idx] if local_idx else 0
        )

    ranges, affected = [], set()
    for start, stop in merged:
        ranges.append((get_char_offset(start), get_char_offset(stop)))
        affected.update(
            range(
                bisect_right(word_offsets, start) - 1, bisect_left(word_offsets, stop)
            )
        )
    bounds = [0, *chain.from_iterable(ranges), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return remaining_text, len(affected), ranges
