"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_REMEMBERED_WORDS = 1_000_000

_WORDS_PER_CALL = 64
_SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")
_ADJACENT_WHITESPACE = r" [\pZ\p{Cc}]|[\pZ\p{Cc}] "
# The NUL byte and its representation in a byte-level vocabulary.
_BARRIER, _BARRIER_TOKEN = "\0", "Ā"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition, by default from ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The definition is shipped with the job, so only the driver needs the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


class Encoder:
    """Batch encoder producing the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across a single space. For such tokenizers, each
    distinct word is encoded once per task and cached, which is several times faster than encoding
    whole texts. Alphabetic words with an optional trailing comma or period also skip the expensive
    pre-tokenizer regex: a barrier byte that never merges separates their parts instead.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._by_word = _splits_at_spaces(config)
        self._barrier = (
            vocabulary[_BARRIER_TOKEN] if _splits_at_barrier(config) else None
        )
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the uint32 token ids of each text; a null text yields an empty array."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_word:
            return [self._ids(text) for text in texts.to_pylist()]
        words = pc.split_pattern(texts, " ")
        needs_regex = pc.match_substring_regex(texts, _ADJACENT_WHITESPACE)
        if needs_regex.true_count:
            regex_texts = pc.if_else(needs_regex, texts, "").to_pylist()
            words = pc.if_else(
                needs_regex, pa.array(map(_SINGLE_SPACE.split, regex_texts)), words
            )

        # A text's first word has no leading space, and its last may have trailing whitespace.
        flat_words = words.flatten()
        offsets = words.offsets.to_numpy()
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        is_inner = np.ones(len(flat_words), bool)
        is_inner[first_idx] = is_inner[last_idx] = False
        encoded = self._look_up(flat_words.filter(is_inner))
        split_points = encoded.offsets.to_numpy()[np.cumsum(is_inner)[last_idx[:-1]]]
        inner_ids = np.split(encoded.flatten().to_numpy(), split_points)
        heads = flat_words.take(first_idx).to_pylist()
        tails = flat_words.take(last_idx).to_pylist()
        return [
            np.concatenate(
                [self._ids(head), inner, self._ids(f" {tail}" if has_tail else "")]
            )
            for head, inner, tail, has_tail in zip(
                heads, inner_ids, tails, last_idx > first_idx
            )
        ]

    def _ids(self, *texts: str) -> np.ndarray:
        return _encode(self._tokenizer, *texts)

    def _simple_ids(self, *texts: str) -> np.ndarray:
        """Fast path of :meth:`_ids` for texts that split only before spaces, commas and periods."""
        for delimiter in " ,.":
            texts = [text.replace(delimiter, _BARRIER + delimiter) for text in texts]
        ids = _encode(self._unsplit, *texts)
        return ids[ids != self._barrier]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each space-prefixed word, encoding and caching new words."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        dict_array = words.dictionary_encode()
        cache_size = len(self._words)
        # Look up cached words in the batch, not the reverse, to keep the hash table small.
        batch_idx = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        is_simple = _are_simple_words(dict_array.dictionary.take(misses)) & (
            self._barrier is not None
        )
        groups = [
            (misses[is_simple], self._simple_ids),
            (misses[~is_simple], self._ids),
        ]
        new_ids = [
            self._each_word(dict_array.dictionary.take(rows), encode_fn)
            for rows, encode_fn in groups
        ]
        misses = np.concatenate([rows for rows, _ in groups])
        self._words = pa.concat_arrays(
            [self._words, dict_array.dictionary.take(misses)]
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        cache_idx[misses] = np.arange(cache_size, len(self._words))
        return self._word_ids.take(cache_idx[dict_array.indices])

    def _each_word(
        self, words: pa.Array, encode_fn: Callable[..., np.ndarray]
    ) -> pa.ListArray:
        """Encode words in batches, then split the token ids per word using byte offsets."""
        ids = encode_fn(*_batch_words(words))
        word_ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        token_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        return pa.ListArray.from_arrays(np.append(0, token_ends).astype(np.int32), ids)

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _encode(tokenizer: Tokenizer, *texts: str) -> np.ndarray:
    # Only the batch API can skip offsets; a batch size of one limits it to this task's core.
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    encodings = (encode([text])[0] for text in texts)
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )


def _batch_words(words: pa.Array) -> Iterator[str]:
    """Join words into strings of up to ``_WORDS_PER_CALL`` space-prefixed words."""
    offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
    batches = pa.ListArray.from_arrays(offsets.astype(np.int32), words)
    return (f" {text}" for text in pc.binary_join(batches, " ").to_pylist())


def _are_simple_words(words: pa.Array) -> np.ndarray:
    trimmed = pc.ascii_rtrim(words, ",.")
    n_punctuation = (
        pc.binary_length(words).to_numpy() - pc.binary_length(trimmed).to_numpy()
    )
    return pc.utf8_is_alpha(trimmed).to_numpy(zero_copy_only=False) & (
        n_punctuation <= 1
    )


def _splits_at_barrier(config: dict) -> bool:
    """Check whether inserting the barrier byte is equivalent to splitting the text there."""
    model = config["model"]
    whole_word_options = (
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        "merges" in model
        and not any(map(model.get, whole_word_options))
        and [token for token in model["vocab"] if _BARRIER_TOKEN in token]
        == [_BARRIER_TOKEN]
        and all(
            re.search("[^A-Za-z,.]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        config["normalizer"] is None
        and required_settings.items() <= pre_tokenizer.items()
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not token["lstrip"]
            and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )
