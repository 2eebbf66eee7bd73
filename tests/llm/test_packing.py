import json
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtide.llm import jobs, tokens
from tagtide.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_into_pieces,
    bin_pack,
    pack_pieces,
)
from tagtide.llm.tokens import Encoder, read_tokenizer
from tagtide.sources.scratch import create_local_df
from tests.llm.corpora import (
    make_documents_df,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tests.support import load

FRAGMENTS = [
    *"  \n\t\xa0\x85\x1c　.'é字🙂7",
    " ",
    "\n\n",
    "the",
    "'s",
    "ing",
    "<|endoftext|>",
]
FRAGMENTS += [",", "\0", "Ā", " the", ". "]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def group_by_sequence(pieces):
    """Group pieces by sequence ID in offset order, asserting that they are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(["not this", *texts], pa.string())[1:])
    assert [ids.tolist() for ids in encoded] == [ids_of(text) for text in texts]


def test_encoder_handles_vocabulary_with_null_byte_merges():
    definition = json.loads(read_tokenizer())
    model = definition["model"]
    model["vocab"]["eĀ"] = max(model["vocab"].values()) + 1
    model["merges"].insert(
        0, "e Ā" if isinstance(model["merges"][0], str) else ["e", "Ā"]
    )
    definition = json.dumps(definition)
    text = "see the lake, the shore. the end"
    (ids,) = Encoder(definition).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )


def test_word_cache_eviction_preserves_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 10)
    encoder = Encoder(read_tokenizer())
    for text in (generate_text(1, 600), generate_text(1, 700), generate_text(2, 5)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_other_tokenizers_fall_back_to_full_text_encoding():
    definition = json.dumps(
        json.loads(read_tokenizer()) | {"normalizer": {"type": "NFKD"}}
    )
    text = "un café ﬁn et noir"
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert Encoder(definition).encode(pa.array([text]))[0].tolist() == expected


def test_packs_each_token_exactly_once_for_edge_case_documents(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, generate_text(1, 20_000)),
        (5, " a" * 2047),
    ]
    rows += [(6, " a" * 2048)] + [(7, "again and again")] * 40
    packed_df = pack_pieces(
        split_into_pieces(with_passthrough_columns(make_documents_df(spark, rows))),
        pool_size=8,
    )
    assert preserves_passthrough_columns(packed_df)
    assembled = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.start):
        actual[piece.doc_id] += assembled[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert actual == {
        n: (ids_of(text) + [1]) * rows.count((n, text)) for n, text in rows
    }
    for sequence_id, pieces in group_by_sequence(packed_df.collect()).items():
        n_tokens = sum(piece.length for piece in pieces)
        assert (
            assembled[sequence_id][n_tokens:] == [0] * (2048 - n_tokens)
            and n_tokens <= 2048
        )


def test_instruction_packing_respects_token_segment_and_loss_limits(spark, ids_of):
    # Synthetic prompts and responses with widely varying lengths.
    rows = [
        (n, generate_text(n, n % 37), generate_text(1000 + n, n * 7 % 23))
        for n in range(400)
    ]
    rows += [(400, generate_text(1, 300), None), (401, None, generate_text(2, 300))]
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=100)
    examples_df = create_local_df(
        spark, rows, "doc_id BIGINT, question STRING, answer STRING"
    )
    pieces_df = split_into_pieces(examples_df, limits, text="answer", prompt="question")
    packed_pieces = pack_pieces(pieces_df, limits).collect()
    usage = np.array(
        [
            (
                sum(p.length for p in sequence),
                len(sequence),
                sum(p.loss_tokens for p in sequence),
            )
            for sequence in group_by_sequence(packed_pieces).values()
        ]
    )
    assert (usage <= (256, 5, 100)).all()
    assert (usage.mean(axis=0) / (256, 5, 100)).max() > 0.9
    loss_token_ids = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece.start):
        loss_token_ids[piece.doc_id] += unpack_token_ids(piece.ids)[
            piece.length - piece.loss_tokens :
        ]
    assert loss_token_ids == {
        doc_id: ids_of(answer) + [1] for doc_id, _, answer in rows
    }


def test_bin_pack_selects_best_fit_for_remaining_capacity():
    # The first piece leaves little token capacity but ample loss-token capacity, so the third fits best.
    demands = np.array([[70, 30, 28], [1, 1, 1], [10, 1, 28]])
    sequences, offsets = bin_pack(demands, np.array([100.0, 10, 60]))
    assert (sequences.tolist(), offsets.tolist()) == ([0, 1, 0], [0, 0, 70])


@pytest.mark.parametrize("length", [11, -1, np.nan])
def test_bin_pack_rejects_oversized_or_invalid_pieces(length):
    with pytest.raises(ValueError):
        bin_pack(np.array([[length], [1], [1]]), np.array([10.0, 2, 10]))


def test_job_packs_all_documents_with_little_padding(spark, medium, ids_of):
    expected = {
        row["doc_id"]: ids_of(row["text"]) + [1] for row in load(medium, "documents")
    }
    pieces = jobs.packed_pieces(spark, medium).collect()
    doc_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert sum(doc_offsets.values()) / (2048 * len(group_by_sequence(pieces))) > 0.99
