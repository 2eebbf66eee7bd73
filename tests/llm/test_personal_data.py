"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import random
import re

from tagtide.llm import jobs
from tagtide.llm.personal_data import find_personal_data
from tagtide.sources.scratch import create_local_df
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tests.support import load


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = [
        sum(divmod(d * (i % 2 + 1), 10))
        for i, d in enumerate(extract_digits(match)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_model_spans(result_df):
    spans = [(row.text, span) for row in result_df.collect() for span in row.spans]
    return {
        text[span.start : span.end]: span.kind
        for text, span in spans
        if not span.formatted
    }


def test_formatted_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"@@..+- _(é🙂\n",
        "ab",
        "0",
        "255",
        "256",
        "a@b.c",
        "1.2.",
        "4111 1111 ",
        "11111111",
    ]
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.999.4.5.6.7", "0000000000255.0.0.1"]
    texts += ["9" * 30 + ".1.1.1", "+30569309025904", "4111111111111111@x.org"]
    texts += ["🙂 +1 (555) 010-9999. 10.0.0.1@a.b"]
    texts += ["".join(rng.choices(parts, k=25)) for _ in range(1500)]
    rows_by_id = collect_by_id(find_personal_data(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        spans = [span[:3] for span in rows_by_id[doc_id].spans if span.formatted]
        assert spans == reference_spans(text), text


def test_long_inputs_avoid_overflow_and_excessive_backtracking(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "x@" + "a." * 100_000 + "b",
    ]
    texts.append("me@a.org, " * 20_000)
    rows_by_id = collect_by_id(find_personal_data(make_documents_df(spark, texts)))
    assert [len(rows_by_id[doc_id].spans) for doc_id in range(5)] == [
        0,
        0,
        0,
        1,
        20_000,
    ]
    assert [rows_by_id[doc_id].redacted for doc_id in (3, 4)] == [
        "[email]",
        "[email], " * 20_000,
    ]


def test_redacts_overlapping_spans_and_preserves_other_text(spark, any_size):
    expected = {
        "🙂 jo@example.org, 10.0.0.1!": "🙂 [email], [ip]!",
        "a 4111111111111111@example.org b": "a [email] b",
        "+30569309025904": "[phone]",
        "Version 4.0 of 2024": "Version 4.0 of 2024",
        "": "",
        None: None,
    }
    rows = [(None, text) for text in expected] * 2
    result_df = find_personal_data(
        with_passthrough_columns(make_documents_df(spark, rows))
    )
    assert [row.redacted == expected[row.text] for row in result_df.collect()] == [
        True
    ] * len(rows)
    assert preserves_passthrough_columns(result_df)


def test_context_bootstrapping_finds_unseen_formats_iteratively(spark, any_size):
    def make_texts(context, values):
        return [
            f"{generate_text(value, 5)} {context} {value}, {generate_text(value * 2, 5)}"
            for value in values
        ]

    local_numbers = [f"030 555 01{n:02d}" for n in range(30)]
    texts = make_texts(
        "Call me on", [f"+49 30 555 0{n:03d}" for n in range(300)] + local_numbers
    )
    # This context never precedes a seed, so it is learned from numbers found via the first context.
    texts += make_texts("our hotline:", [*local_numbers, "0800-HELP-42"])
    # Low-precision context: it precedes some seeds, but mostly unrelated values.
    texts += make_texts("since the", [f"+49 30 555 0{n:03d}" for n in range(8)])
    texts += make_texts("since the", [f"2024-01-{n:02d}" for n in range(1, 25)])
    texts += [
        "Call me on Monday.",
        "Again: 0800-HELP-42.",
        *["rare words +49 30 555 0001"] * 50,
    ]
    texts += ["rare words ISO-9001"]
    result_df = find_personal_data(make_documents_df(spark, texts))
    assert collect_model_spans(result_df) == dict.fromkeys(
        [*local_numbers, "0800-HELP-42"], "phone"
    )
    assert result_df.filter("text LIKE 'Again%'").first().redacted == "Again: [phone]."


def test_learns_new_entity_type_from_custom_seeds(spark):
    customer_ids = [f"C-{n:05d}" for n in range(20)]
    seed_rows = [("customer", customer_id) for customer_id in customer_ids[:16]]
    seeds_df = create_local_df(spark, seed_rows, "kind STRING, value STRING")
    texts = [
        f'{generate_text(customer_id, 3)} client = "{customer_id}"'
        for customer_id in customer_ids
    ]
    texts += ['part = "P-00001"', "our client K-00001"]
    actual = collect_model_spans(
        find_personal_data(make_documents_df(spark, texts), seeds_df)
    )
    assert actual == dict.fromkeys(customer_ids, "customer")


def test_seed_patterns_generalize_to_other_key_formats(spark):
    keys = [hashlib.sha1(bytes([n])).hexdigest() for n in range(12)] + [
        "made_up_Key_01"
    ]
    texts = [f"{generate_text(key, 3)} secret: {key}" for key in keys] + [
        "see table_01"
    ]
    result_df = find_personal_data(
        make_documents_df(spark, texts), seed_shapes=jobs.SEED_PATTERNS
    )
    assert collect_model_spans(result_df) == dict.fromkeys(keys, "key")


def test_job_span_hashes_and_counts_match_reference(spark, medium):
    rows_by_id = collect_by_id(jobs.personal_data_spans(spark, medium))
    for document in load(medium, "documents"):
        row, spans = rows_by_id[document["doc_id"]], reference_spans(document["text"])
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s and "identifier" not in s
        ] == serialized
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in REFERENCE_FORMATS
        )
