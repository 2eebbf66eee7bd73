"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from tagtide.sources.scratch import create_local_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    row id version hash check key line draw range before carried total origin tokens block group
    scope limits counts signal value kind cut cuts count label set size site pages prior pool
    dropped found original whole prompt _salt
""".split()


def generate_text(seed, num_words, sentence=None):
    """Generate a word sequence unique to ``seed``, with a period after every ``sentence`` words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeiouklmnprst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]
    if sentence:
        words = [word + "." * ((i + 1) % sentence == 0) for i, word in enumerate(words)]
    return " ".join(words)


def replace_words(text, num_edits, seed):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a DataFrame from texts or ``(doc_id, text, lang, source)`` tuples, null-padded if short."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def with_passthrough_columns(df):
    """Add passthrough columns that an operator must neither read nor modify."""
    extra_columns = {name: F.lit(f"my {name}") for name in INTERNAL_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit("k"), F.lit(1))})


def preserves_passthrough_columns(df):
    rows = df.collect()
    unchanged = all(
        row[name] == f"my {name}" for row in rows for name in INTERNAL_COLUMN_NAMES
    )
    return bool(rows) and unchanged and all(row["a.b"] == {"k": 1} for row in rows)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
