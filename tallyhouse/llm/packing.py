"""Pack documents into training sequences using best-fit decreasing bin packing with conflicts.

A document is split only if it is longer than a sequence. Pieces are placed longest first, each
into the fullest sequence that has enough capacity and no conflict. A sequence conflicts with a
piece if it already contains a member of the same duplicate cluster, which a model could simply
copy from, or if it has reached the limit for the piece's source.

Consecutive pieces are grouped into fixed-size pools that are packed independently. This bounds
task size regardless of data skew and preserves corpus order across pools.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    input_file_block_start,
    input_file_name,
    md5,
    monotonically_increasing_id,
    xxhash64,
)

from tallyhouse.llm.support.frames import stored
from tallyhouse.plans.ordering import with_row_number

_PIECE_COLUMNS = ["doc_id", "source", "cluster", "piece", "token_start", "n_tokens"]


def pack_sequences(
    docs: DataFrame,
    n_tokens: Column | str,
    *,
    capacity: int = 2048,
    max_per_source: int | None = 2,
    cluster: Column | str | None = None,
    order: Sequence[Column | str] | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Split documents into pieces and assign each piece a sequence and an offset.

    A null source or cluster never causes a conflict. Duplicate rows are each packed separately.
    Pieces of equal length are placed in `order`, and ties between equally full sequences go to
    the one created first.

    Args:
        docs: Documents with `doc_id` and `source` columns, plus `text` unless `cluster` is given.
        n_tokens: The document length in tokens.
        capacity: The sequence length in tokens.
        max_per_source: The maximum pieces from one source per sequence, or None for no limit.
        cluster: The document's duplicate cluster. By default, identical texts form a cluster.
        order: The sort keys used to assign documents to pools. Defaults to a deterministic
            shuffle, which spreads each source and cluster across all pools.
        pool_size: The number of pieces that are packed together.

    Returns:
        One row per piece: `doc_id`, `source`, `cluster`, its index `piece` and `token_start` within
        the document, `n_tokens`, `sequence_id` and `sequence_offset`. Sequence ids follow `order`
        but are not contiguous. A document without a positive length gets one row with a null
        `sequence_id` and `sequence_offset`.
    """
    if min(capacity, pool_size, 1 if max_per_source is None else max_per_source) < 1:
        raise ValueError("capacity, pool_size and max_per_source must be positive.")
    cluster = md5("text") if cluster is None else cluster
    order = order or [xxhash64("doc_id", cluster)]
    rank_cols = [f"rank_{i}" for i in range(len(order))]
    lengths_df = stored(
        docs.select("doc_id", "source", cluster, n_tokens, *order).toDF(
            "doc_id", "source", "cluster", "length", *rank_cols
        )
    )
    pieces_df = (
        lengths_df.withColumn("length", expr("greatest(bigint(length), 0)"))
        .withColumn("last_piece", expr(f"greatest(length - 1, 0) DIV {capacity}"))
        .withColumn("piece", expr("explode(sequence(0L, last_piece))"))
        .withColumn("token_start", col("piece") * capacity)
        .withColumn("n_tokens", expr(f"least(length - token_start, {capacity})"))
    )
    unassigned_df = pieces_df.filter("n_tokens = 0").selectExpr(
        *_PIECE_COLUMNS,
        "bigint(NULL) AS sequence_id",
        "bigint(NULL) AS sequence_offset",
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("position")
        first_pieces, offsets = pack_best_fit(
            pool["n_tokens"].to_pylist(),
            _bits(pool["source"]),
            _bits(pool["cluster"]),
            capacity,
            max_per_source,
        )
        return (
            pool.select(_PIECE_COLUMNS)
            .append_column("sequence_id", pool["position"].take(first_pieces))
            .append_column("sequence_offset", pa.array(offsets, pa.int64()))
        )

    sort_keys = [*rank_cols, "doc_id", "source", "cluster", "length", "piece"]
    return (
        with_row_number(pieces_df.filter("n_tokens > 0"), [], sort_keys)
        .selectExpr(
            *_PIECE_COLUMNS, "position", f"(position - 1) DIV {pool_size} AS pool"
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, unassigned_df.schema.toNullable())
        .union(unassigned_df)
    )


def file_order_keys() -> list[Column]:
    """Return `order` keys that sort rows by input file name, then by position in the file."""
    return [input_file_name(), input_file_block_start(), monotonically_increasing_id()]


@dataclass
class _Bin:
    """A sequence being packed, with bitmasks of the sources and clusters it no longer accepts."""

    sources: int = 0
    clusters: int = 0
    per_source: Counter = field(default_factory=Counter)
    members: list[int] = field(default_factory=list)


def pack_best_fit(
    lengths: Sequence[int],
    source_masks: Sequence[int],
    cluster_masks: Sequence[int],
    capacity: int,
    max_per_source: int | None,
) -> tuple[list[int], list[int]]:
    """Pack one pool. Each piece's source and cluster is a single-bit mask, or 0 for null.

    Returns:
        For each piece, the index of the first piece in its bin, and its own offset in that bin.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for piece in np.argsort(np.negative(lengths), kind="stable").tolist():
        length = lengths[piece]
        source_mask = source_masks[piece]
        cluster_mask = cluster_masks[piece]
        for i in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            target_bin = bins[open_bins[i][1]]
            if not (
                target_bin.sources & source_mask or target_bin.clusters & cluster_mask
            ):
                residual, bin_id = open_bins.pop(i)
                break
        else:
            residual = capacity
            bin_id = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        target_bin.members.append(piece)
        target_bin.clusters |= cluster_mask
        target_bin.per_source[source_mask] += 1
        if target_bin.per_source[source_mask] == max_per_source:
            target_bin.sources |= source_mask
        if residual > length:
            insort(open_bins, (residual - length, bin_id))

    first_pieces = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for members in (sorted(packed_bin.members) for packed_bin in bins):
        offset = 0
        for piece in members:
            first_pieces[piece], offsets[piece] = members[0], offset
            offset += lengths[piece]
    return first_pieces, offsets


def _bits(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value to a unique bit (0 for null), so masks never falsely conflict."""
    codes = pc.dictionary_encode(values.combine_chunks()).indices
    return [0 if code is None else 1 << code for code in codes.to_pylist()]
