"""Train tag vectors from co-occurrence counts using block-wise skip-gram with negative sampling.

The objective depends on the corpus only through tag-context co-occurrence counts (Levy and
Goldberg, 2014), so the corpus is read once and every epoch reuses those counts. As in alternating
least squares, each epoch holds one of a tag's two vectors fixed and optimizes the other. Blocks of
pairs first compute partial gradients for each tag. Blocks of tags then sum them and take gradient
steps, using negative samples that are redrawn for each block and epoch.

Each task receives only the vectors it needs. Randomness is hash-based and sums are computed in
sorted order, so training is deterministic regardless of how the corpus is ordered or partitioned.
"""

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.vectors import VECTOR_SIZE
from tagtide.operators.matrices import to_list_array, normalize_rows
from tagtide.operators.skew import (
    find_hot_keys,
    skip_skew_detection_if_small,
    salted_join,
)
from tagtide.sources.scratch import (
    materialize,
    materialize_with_count,
    drop_materialized,
)

MIN_COUNT = 5
NUM_EPOCHS = 4
NEGATIVE_SAMPLES = 5
DECAY = 0.01
MIN_BLOCKS = 8
TAGS_PER_BLOCK = 10_000
PAIRS_PER_BLOCK = 200_000
PAIRS_PER_SHARD = 100_000
PASSES_PER_CHECKPOINT = 4
ROWS_AT_ONCE = 512

_STATE_SCHEMA = "tag BIGINT, count BIGINT, fixed ARRAY<FLOAT>, free ARRAY<FLOAT>"
_GRADIENT_SCHEMA = f"{_STATE_SCHEMA}, is_first BOOLEAN, sums ARRAY<DOUBLE>"


def train_tag_vectors(
    corpus: DataFrame,
    frequency: DataFrame,
    *,
    size: int = VECTOR_SIZE,
    min_count: int = MIN_COUNT,
    window: int = 5,
    passes: int = NUM_EPOCHS,
    step_lengths: Sequence[float] = (0.5, 0.25, 0.17, 0.12, 0.1),
    noise_samples: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Return ``(tag, vector)`` for tags with at least ``min_count`` occurrences in ``frequency``.

    Training runs for ``passes`` epochs, each taking one gradient step per entry in
    ``step_lengths``. Within an epoch, the tags in a block share about ``noise_samples`` negative
    samples, drawn from the whole vocabulary in proportion to frequency.
    """
    meets_min_count = F.col("count") >= min_count
    n_corpus_tags, vocab_size, total_count = frequency.agg(
        F.count("*"),
        F.count_if(meets_min_count),
        F.sum(F.when(meets_min_count, F.col("count"))),
    ).first()
    if not vocab_size:
        raise ValueError(
            f"Cannot learn tag vectors: no tag occurs {min_count} times in the corpus"
        )
    vocabulary = frequency.filter(meets_min_count).select(
        F.col("tag").alias("name"), F.xxhash64("tag").alias("tag"), "count"
    )
    pair_weights, n_pairs = materialize_with_count(
        _aggregate_vocabulary_pairs(corpus, vocabulary, window, n_corpus_tags)
    )
    pairs = pair_weights.withColumn(
        "block", _block(n_pairs / PAIRS_PER_BLOCK, "tag", "shard")
    )
    pair_tags = pairs.select(
        F.posexplode(F.array("tag", "context")).alias("end", "tag"), "block"
    )
    block_tags = pair_tags.groupBy("tag", "block").agg(
        (F.min("end") == 0).alias("is_owner")
    )
    routes = materialize(block_tags.withColumnRenamed("block", "to"))

    def optimize(rows: pa.Table) -> pa.Table:
        return _optimize_block(rows, step_lengths)

    state = vocabulary.select("tag", "count", _random_vector(size, seed).alias("fixed"))
    state = state.withColumn("free", F.col("fixed"))
    checkpoints = []
    sampling_prob = F.least(F.col("count") * (noise_samples / total_count), F.lit(1.0))
    for epoch in range(passes):
        if epoch and epoch % PASSES_PER_CHECKPOINT == 0:
            checkpoints.append(state := materialize(state))
        routed_vectors = routes.join(state, "tag").withColumn(
            "free", F.when(routes.is_owner, F.col("free"))
        )
        by_block = (
            pairs.drop("shard").groupBy("block").cogroup(routed_vectors.groupBy("to"))
        )
        partial_gradients = by_block.applyInArrow(
            _compute_partial_gradients, _GRADIENT_SCHEMA
        )
        block_inputs = _with_negative_samples(
            partial_gradients,
            vocab_size,
            sampling_prob,
            F.xxhash64(F.lit(f"{seed}/{epoch}"), "tag"),
        )
        state = block_inputs.groupBy("block").applyInArrow(optimize, _STATE_SCHEMA)
    vector = F.zip_with("fixed", "free", lambda x, y: x.cast("double") + y).alias(
        "vector"
    )
    named_vectors = state.join(vocabulary.select("tag", "name"), "tag").select(
        "name", vector
    )
    vectors = materialize(named_vectors.toDF("tag", "vector"))
    drop_materialized(pair_weights, routes, *checkpoints)
    return vectors


def build_context_pairs(corpus: DataFrame, window: int) -> DataFrame:
    """Return ``(tag, context, weight)`` per context position, weighting closer positions higher."""
    index = F.col("index")
    last_index = F.array_size("clean_tags") - 1
    context_indices = F.sequence(
        F.greatest(index - window, F.lit(0)), F.least(index + window, last_index)
    )
    return (
        corpus.select("clean_tags", F.posexplode("clean_tags").alias("index", "tag"))
        .withColumn("other", F.explode(context_indices))
        .filter(F.col("other") != index)
        .select(
            "tag",
            F.get("clean_tags", F.col("other")).alias("context"),
            (window + 1 - F.abs(F.col("other") - index)).alias("weight"),
        )
    )


def _aggregate_vocabulary_pairs(
    corpus: DataFrame, vocabulary: DataFrame, window: int, n_corpus_tags: int
) -> DataFrame:
    """Sum the weights of each pair of vocabulary tags. Tags are identified by hash from here on.

    ``shard`` splits the pairs of frequent tags, which can have a very large number of contexts.
    """
    # A zero-weight self-pair keeps a tag in training even if all its contexts are out of vocabulary.
    pairs = (
        build_context_pairs(corpus, window)
        .withColumns({name: F.xxhash64(name) for name in ("tag", "context")})
        .union(vocabulary.select("tag", "tag", F.lit(0)))
        .groupBy("tag", "context")
        .agg(F.sum("weight").alias("weight"))
    )
    hot = skip_skew_detection_if_small(n_corpus_tags)
    if hot is None:
        pairs = materialize(pairs)
        hot = find_hot_keys(pairs, ["tag"])
    contexts = vocabulary.select(F.col("tag").alias("context"))
    pairs = salted_join(pairs, contexts, ["context"], "left_semi", hot)
    n_shards = F.ceil(
        F.least(2 * window * F.col("count"), F.lit(n_corpus_tags)) / PAIRS_PER_SHARD
    )
    return salted_join(
        pairs, vocabulary.select("tag", "count"), ["tag"], hot=hot
    ).select("tag", "context", "weight", F.pmod("context", n_shards).alias("shard"))


def _with_negative_samples(
    partial_gradients: DataFrame, tags: int, sampling_prob: Column, draw: Column
) -> DataFrame:
    """Assign each partial gradient to its tag's ``block`` and add negative samples.

    Each tag is replicated as a negative sample to a ``sampling_prob`` fraction of the blocks. Its
    ``noise`` weight is scaled by the inverse probability to correct for the blocks it skips.
    """
    n_blocks = max(MIN_BLOCKS, ceil(tags / TAGS_PER_BLOCK))
    n_copies = F.when(
        F.col("is_first"), F.floor(sampling_prob * n_blocks + _uniform_hash(draw))
    ).otherwise(0)
    is_gradient = F.col("copy") == 0
    tag_block = _block(n_blocks, "tag")
    return partial_gradients.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_copies))
    ).select(
        "tag",
        "count",
        "fixed",
        *(F.when(is_gradient, F.col(name)).alias(name) for name in ("free", "sums")),
        F.when(~is_gradient, F.col("count") / sampling_prob).alias("noise"),
        F.when(is_gradient, tag_block)
        .otherwise((F.pmod(draw, F.lit(n_blocks)) + F.col("copy")) % n_blocks)
        .alias("block"),
    )


def _block(target_blocks: float, *keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(max(MIN_BLOCKS, ceil(target_blocks))))


def _uniform_hash(*cols: Column) -> Column:
    return F.xxhash64(*cols) / 2.0**64 + 0.5


def _random_vector(size: int, seed: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(size)),
        lambda dim: ((_uniform_hash(F.lit(seed), F.col("name"), dim) - 0.5) / 3).cast(
            "float"
        ),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _gradient_coefficients(free: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return the gradient coefficient ``sigmoid(-dot(free, context))`` for each row."""
    return _sigmoid(-np.einsum("ij,ij->i", free, contexts))


def _context_gradients(free: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return each row's positive-pair gradient with respect to its ``free`` vector."""
    return _gradient_coefficients(free, contexts)[:, None] * contexts


def _apply_in_chunks(
    func: Callable[..., np.ndarray], *arrays: np.ndarray
) -> np.ndarray:
    """Evaluate ``func(*arrays)`` in row chunks to limit the size of intermediate results."""
    slices = (
        slice(start, start + ROWS_AT_ONCE)
        for start in range(0, len(arrays[0]), ROWS_AT_ONCE)
    )
    return np.concatenate([func(*(array[rows] for array in arrays)) for rows in slices])


def _non_null_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return the non-null vectors as rows of a matrix, copying the data at most once."""
    arrays = [chunk.flatten().to_numpy() for chunk in vectors.chunks]
    values = np.concatenate(arrays) if len(arrays) > 1 else arrays[0]
    return values.reshape(len(vectors) - vectors.null_count, -1)


def _sorted_pairs(
    pairs: pa.Table, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort pairs by tag and context, and return the indices of both in ``tags`` plus the weights."""
    pair_hashes = [pairs[name].to_numpy() for name in ("tag", "context")]
    order = np.lexsort(pair_hashes[::-1])
    unique_tags, row_idx = np.unique(tags, return_index=True)
    tag_idx, context_idx = (
        row_idx[np.searchsorted(unique_tags, hashes[order])] for hashes in pair_hashes
    )
    return tag_idx, context_idx, pairs["weight"].to_numpy()[order]


def _compute_partial_gradients(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    """Return each tag's state and ``sums`` of weights, contexts and gradients for a block of pairs.

    ``is_first`` marks exactly one partial gradient per tag. Sums are computed one dimension at a
    time, so each pair needs memory for a few scalars instead of a few vectors.
    """
    tag_idx, context_idx, weight = _sorted_pairs(pairs, vectors["tag"].to_numpy())
    starts = np.flatnonzero(np.diff(tag_idx, prepend=-1))
    fixed = _non_null_vectors(vectors["fixed"])
    free = _non_null_vectors(vectors["free"])
    free_idx = np.cumsum(vectors["free"].is_valid().to_numpy()) - 1

    def compute_coefficients(tags: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        return _gradient_coefficients(free[free_idx[tags]], fixed[contexts])

    coefficients = _apply_in_chunks(compute_coefficients, tag_idx, context_idx)
    sums = np.empty((len(starts), 1 + 2 * fixed.shape[1]))
    sums[:, 0] = np.add.reduceat(weight, starts)
    context_sums, gradient_sums = np.hsplit(sums[:, 1:], 2)
    for dim, column in enumerate(fixed.T):
        values = column.take(context_idx)
        context_sums[:, dim] = np.add.reduceat(weight * values, starts)
        gradient_sums[:, dim] = np.add.reduceat(
            weight * (coefficients * values), starts
        )
    state_idx = tag_idx[starts]
    is_first = np.logical_or.reduceat(tag_idx == context_idx, starts)
    state = {name: vectors[name].to_numpy()[state_idx] for name in ("tag", "count")}
    state |= {
        "fixed": to_list_array(fixed[state_idx]),
        "free": to_list_array(free[free_idx[state_idx]]),
    }
    return pa.table({**state, "is_first": is_first, "sums": to_list_array(sums)})


def _optimize_block(rows: pa.Table, step_lengths: Sequence[float]) -> pa.Table:
    """Update the free vectors of one block's tags, then swap the free and fixed vectors.

    Tags are independent within an epoch, so they are scored in small chunks.
    """
    tags = rows["tag"].to_numpy()
    is_gradient = rows["noise"].is_null().to_numpy()
    gradient_idx = np.flatnonzero(is_gradient)
    sample_idx = np.flatnonzero(~is_gradient)
    if not len(gradient_idx):
        return pa.table({})
    # Only partial gradient rows have a free vector and sums.
    fixed, initial_free, sums = (
        _non_null_vectors(rows[name]) for name in ("fixed", "free", "sums")
    )
    order = np.lexsort((sums[:, 1], tags[gradient_idx]))
    _, starts, sizes = np.unique(
        tags[gradient_idx[order]], return_index=True, return_counts=True
    )
    sample_idx = sample_idx[np.argsort(tags[sample_idx], kind="stable")]
    noise_vectors, noise_weights = fixed[sample_idx], rows["noise"].to_numpy()[
        sample_idx
    ].astype(np.float32)
    noise_weights /= noise_weights.sum()

    def update_vectors(group_starts: np.ndarray, group_ends: np.ndarray) -> np.ndarray:
        totals = np.add.reduceat(
            sums[order[group_starts[0] : group_ends[-1]]],
            group_starts - group_starts[0],
        )
        means = (totals[:, 1:] / np.maximum(totals[:, :1], 1)).astype(np.float32)
        (mean_context, mean_gradient), free = (
            np.hsplit(means, 2),
            initial_free[order[group_starts]],
        )
        # The positive gradient is exact on the first step. Later steps approximate its change
        # using the gradient of the mean context.
        correction = mean_gradient - _context_gradients(free, mean_context)
        for step_length in step_lengths:
            noise_gradient = (
                _sigmoid(free @ noise_vectors.T) * noise_weights
            ) @ noise_vectors
            positive_gradient = _context_gradients(free, mean_context) + correction
            free += step_length * normalize_rows(
                positive_gradient - NEGATIVE_SAMPLES * noise_gradient - DECAY * free
            )
        return free

    state_idx = gradient_idx[order[starts]]
    updated = _apply_in_chunks(update_vectors, starts, starts + sizes)
    state = {name: rows[name].to_numpy()[state_idx] for name in ("tag", "count")}
    return pa.table(
        {
            **state,
            "fixed": to_list_array(updated),
            "free": to_list_array(fixed[state_idx]),
        }
    )
