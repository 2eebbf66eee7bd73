"""Pack examples into training sequences using vector bin packing.

Each sequence has limits on tokens, segments and loss tokens (tokens that contribute to the loss;
for instruction data, only the response tokens). Sequences are filled using the dot-product
heuristic from Panigrahy et al., "Heuristics for Vector Bin Packing" (2011): among the pieces that
fit, pick the one whose demand vector has the largest dot product with the remaining capacity.

The steps are :func:`split_into_pieces`, :func:`pack_pieces` and :func:`assemble_sequences`.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.llm.batches import release_memory, returning_memory, split_batches
from tagtide.llm.rows import ROW_COLUMN, unwrap_rows, wrap_rows
from tagtide.llm.tokens import Encoder, read_tokenizer
from tagtide.operators.skew import SALT_COLUMN, salt_hot_keys, find_hot_keys
from tagtide.session import parallelism
from tagtide.sources.scratch import materialize_with_count

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SIZE_COLUMNS = ["start", "length", "loss_tokens", "doc_tokens"]


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def split_into_pieces(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    text: str = "text",
    prompt: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each row and split it into the fewest pieces that fit the limits.

    A row is encoded as its ``prompt`` tokens (excluded from the loss), its ``text`` tokens and
    ``end_id``. Nulls are treated as empty strings, so every row yields at least one piece. The two
    text columns are replaced by ``start``, ``length``, ``loss_tokens`` (the number of trailing
    tokens included in the loss), ``doc_tokens`` and ``ids`` (token ids as little-endian uint32).
    ``tokenizer`` is the path to a tokenizer file.
    """
    tokenizer_definition = read_tokenizer(tokenizer)
    prompt_col = F.col(prompt) if prompt else F.lit("")
    wrapped = wrap_rows(
        examples, text=F.make_valid_utf8(text), prompt=F.make_valid_utf8(prompt_col)
    )
    wrapped = wrapped.withColumn(
        ROW_COLUMN, F.col(ROW_COLUMN).dropFields(text, prompt or text)
    )

    @returning_memory
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        end_token = np.array([end_id], _TOKEN_ID_DTYPE)
        for batch in split_batches(batches):
            encoded_texts = encoder.encode(batch["text"])
            encoded_prompts = (
                encoder.encode(batch["prompt"])
                if prompt
                else [end_token[:0]] * len(encoded_texts)
            )
            sizes, pieces = [], []
            for row_index, (prompt_ids, text_ids) in enumerate(
                zip(encoded_prompts, encoded_texts)
            ):
                ids = np.concatenate(
                    [prompt_ids, text_ids, end_token], dtype=_TOKEN_ID_DTYPE
                )
                for start, stop, loss_tokens in _iter_piece_bounds(
                    len(ids), len(prompt_ids), limits
                ):
                    sizes.append(
                        (row_index, start, stop - start, loss_tokens, len(ids))
                    )
                    pieces.append(ids[start:stop].tobytes())
            row_indices, *columns = np.array(sizes, np.int64).T
            yield pa.record_batch(
                [batch[ROW_COLUMN].take(row_indices), *columns, pieces],
                [ROW_COLUMN, *_SIZE_COLUMNS, "ids"],
            )

    schema = _extend_schema(wrapped.select(ROW_COLUMN), *_SIZE_COLUMNS).add(
        "ids", "binary"
    )
    return unwrap_rows(
        wrapped.mapInArrow(tokenize_batches, schema), *_SIZE_COLUMNS, "ids"
    )


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    key: str = "doc_id",
    pool_size: int = 4096,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from :func:`split_into_pieces`.

    Pieces are hash-partitioned into pools of about ``pool_size``, each packed independently.
    Sequence ids are unique but not consecutive, and pieces are contiguous from offset 0 within a
    sequence. The hash also breaks ties, and duplicate rows are packed as separate pieces. A piece
    whose sizes are null or exceed the limits raises an error.
    """
    piece_hash = F.xxhash64(key, "start", "length", "loss_tokens")
    wrapped, n_pieces = materialize_with_count(wrap_rows(pieces, draw=piece_hash))
    n_pools = max(ceil(n_pieces / pool_size), 1)
    hot_keys = find_hot_keys(wrapped, ["draw"], pool_size) if n_pools > 1 else {}
    pool_id = F.pmod(F.xxhash64("draw", SALT_COLUMN), F.lit(n_pools)).cast("int")
    pooled = salt_hot_keys(wrapped, ["draw"], hot_keys).select(
        ROW_COLUMN, "draw", pool_id.alias("pool")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        release_memory()
        order = pool["draw"].to_numpy().argsort()
        rows = pool[ROW_COLUMN]
        lengths, loss_tokens = (
            pc.struct_field(rows, name) for name in ("length", "loss_tokens")
        )
        demands = np.array(
            [lengths.take(order), np.ones(len(order)), loss_tokens.take(order)]
        )
        assignments = bin_pack(demands, np.array(astuple(limits), float))
        # Reorder the assignments to match the pool's row order, to avoid copying its token ids.
        sequence_ids, offsets = np.array(assignments)[:, order.argsort()]
        sequence_ids = sequence_ids * n_pools + pool["pool"][0].as_py()
        return pa.table(
            {ROW_COLUMN: rows, "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = _extend_schema(pooled.select(ROW_COLUMN), "sequence_id", "offset")
    # Partition directly by pool id; hashing would give some tasks several pools and others none.
    pooled = pooled.repartitionById(
        min(n_pools, parallelism(pieces.sparkSession)), "pool"
    )
    return unwrap_rows(
        pooled.groupBy("pool").applyInArrow(pack_pool, schema), "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and its ``segments``.

    Each segment is ``(offset, length, loss_tokens)``, enough to derive attention and loss masks.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padding = F.lit(np.full(limits.tokens, pad_id, _TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.substring(
            F.concat(ids, padding), 1, limits.tokens * _TOKEN_ID_DTYPE.itemsize
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("segments"),
    )


def bin_pack(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and token offset of each piece.

    ``demands`` has one column per piece, with token counts in the first row. Each dimension is
    normalized by its capacity and weighted by its total demand, so the tightest limit dominates.
    """
    if not ((demands >= 0) & (demands <= capacity[:, None])).all():
        raise ValueError("A piece does not fit the limits of a sequence")
    weights = demands.sum(axis=1) / capacity**3
    sequence_ids, offsets = np.zeros((2, demands.shape[1]), np.int64)
    unassigned = np.ones(demands.shape[1], bool)
    sequence_id = 0
    while unassigned.any():
        remaining_capacity = capacity.copy()
        fits = unassigned.copy()
        while fits.any():
            best = np.where(fits, (weights * remaining_capacity) @ demands, -1).argmax()
            sequence_ids[best], offsets[best] = (
                sequence_id,
                capacity[0] - remaining_capacity[0],
            )
            remaining_capacity -= demands[:, best]
            unassigned[best] = fits[best] = False
            fits &= (demands <= remaining_capacity[:, None]).all(axis=0)
        sequence_id += 1
    return sequence_ids, offsets


def _iter_piece_bounds(
    n_tokens: int, n_prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, stop, loss_tokens)`` for each piece."""
    start = 0
    while start < n_tokens:
        loss_start = max(start, n_prompt_tokens)
        stop = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, stop, max(stop - loss_start, 0)
        start = stop


def _extend_schema(df: DataFrame, *long_columns: str) -> StructType:
    return df.withColumns(dict.fromkeys(long_columns, F.lit(None).cast("long"))).schema
