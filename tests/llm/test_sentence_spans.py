import random
import re
from functools import cache

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import jobs
from tagtide.llm.sentence_spans import SpanSize, remove_repeated_spans, split_sentences
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tests.support import load, collect_sorted_tuples


@cache
def rank(word):
    return (
        sum(xxhash.xxh32_intdigest(bytes([byte])) for byte in f"{word} ".encode())
        % 2**32
    )


def brute_force_spans(sentences):
    """Return the word range of each span by scanning every sentence and 50-word window."""
    words, spans, start = (
        [word for sentence in sentences for word in sentence],
        set(),
        0,
    )
    for first, sentence in enumerate(sentences):
        stop = start
        for last in range(first, len(sentences)):
            stop += len(sentences[last])
            if stop - start >= (20 if last - first >= 2 else 30):
                spans.add((start, stop))
                break
        start += len(sentence)
    covered_windows = {
        offset for start, stop in spans for offset in range(stop - 49, start)
    }
    for offset in set(range(len(words) - 49)) - covered_windows:
        start = min(range(offset, offset + 21), key=lambda pos: rank(words[pos]))
        spans.add((start, start + 30))
    return sorted(spans)


def deduplicate_sequentially(texts):
    """Remove duplicate spans in one ordered pass, comparing span words rather than hashes."""
    seen, cleaned = set(), []
    for text in texts:
        sentences, duplicate_positions = [
            part for part in split_sentences(text) if part.strip()
        ], set()
        tokens = [
            token for part in sentences for token in re.findall(r"\s*\S+\s*", part)
        ]
        for start, stop in brute_force_spans(
            [part.lower().split() for part in sentences]
        ):
            words = tuple(token.strip().lower() for token in tokens[start:stop])
            duplicate_positions.update(range(start, stop) if words in seen else ())
            seen.add(words)
        retained_tokens = [
            token for pos, token in enumerate(tokens) if pos not in duplicate_positions
        ]
        cleaned.append(text.removesuffix("".join(tokens)) + "".join(retained_tokens))
    return cleaned


def test_splits_at_sentence_boundaries():
    parts = ["\n", "Is 3.5 more?! ", '"Yes."  ', "A list\n\n", "字。", "see a.b."]
    assert split_sentences("".join(parts)) == parts


@settings(max_examples=300, database=None, derandomize=True)
@given(st.text('ab .!?"\n\t。)'))
def test_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == text and all(split_sentences(text))


def test_span_extends_to_minimum_word_count():
    assert list(map(tuple, SpanSize(3, 6, 9).spans([1, 1, 1, 3, 9, 0, 2, 2]))) == [
        *[(0, 4), (1, 5), (2, 5), (3, 5)],
        (4, 5),
    ]


def test_rejects_span_longer_than_passage():
    with pytest.raises(ValueError):
        SpanSize(long_words=60)


@pytest.mark.parametrize("sentence", [None, 7, 26, 45])
def test_detects_fifty_word_duplicates_at_any_offset(spark, sentence):
    source_words = generate_text(0, 3000, sentence).split()
    rng = random.Random(1)
    texts, unique_parts = [" ".join(source_words)], {}
    for doc_id in range(1, 101):
        offset = rng.randrange(len(source_words) - 50)
        unique_parts[doc_id] = [
            generate_text(f"{doc_id}{side}", rng.randint(1, 80), sentence)
            for side in "ab"
        ]
        texts.append(
            " ".join(
                [
                    unique_parts[doc_id][0],
                    *source_words[offset : offset + 50],
                    unique_parts[doc_id][1],
                ]
            )
        )
    rows_by_id = collect_by_id(remove_repeated_spans(make_documents_df(spark, texts)))
    assert rows_by_id[0].text == texts[0]
    for doc_id, (prefix, suffix) in unique_parts.items():
        text = rows_by_id[doc_id].text
        assert (
            text.startswith(prefix)
            and text.endswith(suffix)
            and rows_by_id[doc_id].n_removed
        )
        assert len(text.split()) <= len(texts[doc_id].split()) - 20
    assert [
        rows_by_id[doc_id].text for doc_id in range(101)
    ] == deduplicate_sequentially(texts)


def test_unpunctuated_repetition_keeps_only_prefix_and_suffix(spark):
    (row,) = remove_repeated_spans(make_documents_df(spark, ["la " * 50_000])).collect()
    # Only the first word and the 20 words after the last passage's span remain.
    assert (row.text, row.n_removed) == ("la " * 21, 1)


def test_batch_without_words_is_unchanged(spark):
    texts = [None, "", " \n "]
    result_df = remove_repeated_spans(
        make_documents_df(spark, texts).coalesce(1)
    ).select("doc_id", "text")
    assert collect_sorted_tuples(result_df) == list(enumerate(texts))


def test_keeps_only_first_occurrence(spark, any_size):
    passage = generate_text(1, 60, sentence=10)
    unique_parts = [generate_text(n, 30, sentence=10) for n in range(2, 8)]
    rows = [
        (5, f"{unique_parts[0]} {passage} {unique_parts[1]}"),
        (
            6,
            f"🙂 {unique_parts[2]}\n{passage.upper().replace(' ', '  ')}\n{unique_parts[3]}",
        ),
        (7, f"{unique_parts[4]} {unique_parts[5]} {unique_parts[4]}"),
        (8, passage),
        *[
            (9, "Thanks. See you. Bye."),
            (10, "Thanks. See you. Bye."),
            (11, None),
            (12, ""),
        ],
    ]
    result_df = remove_repeated_spans(
        with_passthrough_columns(make_documents_df(spark, rows))
    )
    rows_by_id = collect_by_id(result_df)
    expected_changes = {
        6: f"🙂 {unique_parts[2]}\n{unique_parts[3]}",
        7: f"{unique_parts[4]} {unique_parts[5]} ",
        8: "",
    }
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == dict(
        rows
    ) | expected_changes
    assert [rows_by_id[doc_id].n_removed for doc_id, _ in rows] == [
        0,
        6,
        3,
        6,
        0,
        0,
        0,
        0,
    ]
    ((start, end),) = rows_by_id[6].removed
    assert rows[1][1][:start] + rows[1][1][end:] == expected_changes[6]
    assert preserves_passthrough_columns(result_df)


def test_handles_duplicate_rows_null_ids_and_long_texts(spark):
    short_text = generate_text(1, 30, sentence=10)
    long_text = generate_text(2, 100_000)
    rows = [
        (1, short_text),
        (1, short_text),
        (None, long_text),
        (2, long_text),
        (3, f"{short_text} " * 5000),
    ]
    result_df = remove_repeated_spans(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert collect_sorted_tuples(result_df) == [
        (None, long_text),
        (1, short_text),
        (1, short_text),
        (2, ""),
        (3, ""),
    ]


def test_overlapping_duplicates_match_sequential_reference(spark):
    rng = random.Random(0)
    sentence_pool = [
        generate_text(n, rng.choice([1, 4, 9, 16, 35])) + ". " for n in range(14)
    ]
    texts = [
        "".join(rng.choices(sentence_pool, k=rng.randint(0, 15))) for _ in range(200)
    ]
    result_df = remove_repeated_spans(make_documents_df(spark, texts)).select(
        "doc_id", "text"
    )
    assert collect_sorted_tuples(result_df) == list(
        enumerate(deduplicate_sequentially(texts))
    )


def test_job_matches_sequential_reference(spark, medium):
    ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in load(medium, "documents"))
    )
    rows_by_id = collect_by_id(jobs.repeated_passages(spark, medium))
    for doc_id, text, cleaned in zip(ids, texts, deduplicate_sequentially(texts)):
        assert rows_by_id[doc_id].text == cleaned
        assert rows_by_id[doc_id].removed_chars == len(text) - len(cleaned)
