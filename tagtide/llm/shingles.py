"""MinHash sketches and exact Jaccard comparison of word shingle sets.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
yields a single shingle of all its words, and a text without words yields none.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.llm.batches import apply_text_udf

MINWISE_TOKENS = 128
TOKEN_BYTES = 2
PARITY_BITS = 2048

_SHINGLE_BATCH_SIZE = 1024
_SKETCH_TYPE = pa.struct(
    [
        ("size", pa.int64()),
        ("fingerprint", pa.binary()),
        ("signature", pa.binary()),
        ("parity", pa.binary()),
    ]
)


def sketch_text(text: Column, width: int, seed: int) -> Column:
    """Return a ``(size, fingerprint, signature, parity)`` struct for a text's shingle set.

    Equal sets have the same ``fingerprint``. ``signature`` holds the MinHash tokens; each matches
    between two sets with probability equal to their Jaccard similarity. Each shingle flips one bit
    of ``parity``, so the Hamming distance between two parities is a lower bound on the size of the
    sets' symmetric difference.
    """
    multipliers = np.random.default_rng(seed).integers(
        2**32, size=(MINWISE_TOKENS, 1), dtype=np.uint32
    )
    multipliers |= 1

    def compute_sketch(text: bytes) -> tuple:
        hashes = _hash_shingles(text, width)
        if not len(hashes):
            return 0, None, None, None
        high_bits = (hashes >> 32).astype(np.uint32)
        low_bits = (hashes % PARITY_BITS).astype(np.intp)
        min_hashes = np.full(MINWISE_TOKENS, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * high_bits[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        parity = np.packbits(
            np.bincount(low_bits, minlength=PARITY_BITS).astype(np.uint8) & 1
        )
        fingerprint = xxhash.xxh3_128_digest(hashes.tobytes())
        return (
            len(hashes),
            fingerprint,
            min_hashes.astype(np.uint16).tobytes(),
            parity.tobytes(),
        )

    return apply_text_udf(compute_sketch, _SKETCH_TYPE, text)


def are_similar(left: Column, right: Column, width: int, threshold: float) -> Column:
    """Check whether two texts' shingle sets have a Jaccard similarity of at least ``threshold``.

    Compares the actual words with exact arithmetic to avoid hash collisions and rounding errors.
    """
    min_similarity = Fraction(str(threshold))

    def meets_threshold(left_set: set, right_set: set) -> bool:
        n_shared = len(left_set & right_set)
        return (
            n_shared >= min_similarity * (len(left_set) + len(right_set) - n_shared) > 0
        )

    @F.arrow_udf("BOOLEAN")
    def compare_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        set_pairs = (
            [_extract_shingles(text.as_py(), width) for text in pair]
            for pair in zip(left_texts, right_texts)
        )
        return pa.array([meets_threshold(*pair) for pair in set_pairs], pa.bool_())

    return compare_udf(left.cast("binary"), right.cast("binary"))


def _extract_shingles(text: bytes | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or b"").lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for start in range(1, min(width, len(word_hashes))):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[start : start + n_shingles]
        )
    hashes = np.sort(hashes ^ (hashes >> 29))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
