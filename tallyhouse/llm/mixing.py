"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and concatenated into a stream, which is split into fixed-size
blocks. `pfair` assigns each block a release time, a deadline and a slot based on the exact weights.
`mix_blocks` splits documents at block boundaries, so the schedule's error bound holds for the
bytes actually read. `mix_sources` keeps documents whole, at the cost of a looser bound.

Documents are never repeated, so the mix ends when any source has too little data left to sustain
its weight. A null source is treated as a separate source with the key None. Duplicate rows count
as separate documents, and rows with the same id and text are adjacent, in arbitrary order. Large
sources are sorted in slices, never in a single task. Empty input produces empty output.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tallyhouse.llm import pfair
from tallyhouse.llm.support.frames import broadcast_if_small, stored
from tallyhouse.plans.ordering import OrderedGroups

Source = str | None

MAX_SOURCES = 2_000_000
"""Limits memory use: the driver and each scheduling task hold one weight per source."""

SCHEDULE_COLUMNS = ("weight", "block", "block_offset", "release", "deadline", "slot")
SPAN_COLUMNS = ("byte_start", "n_bytes")


def mix_blocks(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    *,
    budget: float = 0.8,
    block_bytes: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Split documents into fixed-size blocks and interleave the blocks by source weight.

    In any prefix of the mix, each source's byte count is less than one block from its target
    share. This requires full blocks, so a source's trailing partial block is excluded from the
    mix. A null or empty text produces one zero-length span.

    Args:
        docs: Documents with `doc_id`, `source` and `text` columns. Scanned several times.
        weights: Each source's relative share of the bytes, treated as an exact decimal. Omitted
            sources get zero weight, and sources without a full block are ignored. Defaults to
            the result of `compute_balanced_weights`.
        budget: The fraction of the corpus that the default weights aim to use.
        block_bytes: The block size in bytes.
        seed: The seed for shuffling documents within each source.

    Returns:
        One row per document and block it overlaps, with the columns of `docs`, the span of UTF-8
        text in that block (`byte_start` and `n_bytes`), the source's `weight`, the `block`, the
        span's `block_offset`, and the block's `release`, `deadline` and `slot`. `slot` is null for
        blocks excluded from the mix. Sort by `slot` and `block_offset` to read the mix in order.
    """
    output_cols = *SPAN_COLUMNS, *SCHEDULE_COLUMNS
    sized_df, aliases = _prepare_documents(docs.drop(*output_cols), 0, seed)
    block_counts = _count_blocks_per_source(sized_df, block_bytes, math.floor)
    last_byte = "offset + greatest(bytes - 1, 0)"
    block_range = expr(
        f"sequence(offset DIV {block_bytes}, ({last_byte}) DIV {block_bytes})"
    )
    start = greatest("offset", col("block") * block_bytes)
    end = least(expr("offset + bytes"), (col("block") + 1) * block_bytes)
    spans_df = (
        _add_stream_offsets(sized_df)
        .withColumn("block", explode(block_range))
        .withColumns({"byte_start": start - col("offset"), "n_bytes": end - start})
        .withColumn("block_offset", start % block_bytes)
    )
    scheduled_df = _join_schedule(spans_df, block_counts, weights, budget)
    return scheduled_df.select(*aliases, *output_cols).toDF(
        *aliases.values(), *output_cols
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    *,
    budget: float = 0.8,
    block_bytes: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Like `mix_blocks`, but return one row per document, assigned to the block where it starts.

    A source's trailing partial block is counted, and a null or empty text counts as one byte. A
    slot with no rows is occupied by the remainder of a long document. With n sources, and L the
    block size plus the length of the longest document, a source of weight w stays within
    (1 + w * n) * L bytes of its target share.
    """
    sized_df, aliases = _prepare_documents(docs.drop(*SCHEDULE_COLUMNS), 1, seed)
    block_counts = _count_blocks_per_source(sized_df, block_bytes, math.ceil)
    blocks_df = _add_stream_offsets(sized_df).selectExpr(
        "*",
        f"offset DIV {block_bytes} AS block",
        f"offset % {block_bytes} AS block_offset",
    )
    scheduled_df = _join_schedule(blocks_df, block_counts, weights, budget)
    return scheduled_df.select(*aliases, *SCHEDULE_COLUMNS).toDF(
        *aliases.values(), *SCHEDULE_COLUMNS
    )


def sort_by_mix_order(mixed_df: DataFrame) -> DataFrame:
    """Drop unscheduled rows from `mix_blocks` or `mix_sources` output and sort in mix order."""
    return mixed_df.filter("slot IS NOT NULL").orderBy("slot", "block_offset")


def compute_balanced_weights(
    block_counts: Mapping[Source, int], budget: float
) -> dict[Source, int]:
    """Allocate a `budget` fraction of all blocks across sources as evenly as possible.

    The returned weights are block counts. Small sources are used in full and large ones are capped
    at a common limit, as in Chung et al., "UniMax" (2023), with a single epoch.
    """
    if not 0 < budget <= 1:
        raise ValueError("budget must be above 0 and at most 1.")
    remaining = math.ceil(Fraction(str(budget)) * sum(block_counts.values()))
    weights = {}
    for source in sorted(block_counts, key=block_counts.get):
        cap = max(1, -(-remaining // (len(block_counts) - len(weights))))
        weights[source] = min(block_counts[source], cap)
        remaining -= weights[source]
    return weights


def to_integer_weights(weights: Sequence[float | Fraction]) -> list[int]:
    """Scale `weights` to integers with the same ratios, treating 0.1 as exactly 1/10."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


def _prepare_documents(
    docs: DataFrame, min_bytes: int, seed: int
) -> tuple[DataFrame, dict[str, str]]:
    """Add `source`, `bytes` and the shuffle key `draw`, and alias the input columns.

    Returns the DataFrame and a mapping from each alias to its original column name.
    """
    # Aliasing the caller's columns avoids name collisions and still allows column pruning.
    aliases = {f"given_{i}": name for i, name in enumerate(docs.columns)}
    sized_df = docs.select(
        *(struct("*")[name].alias(alias) for alias, name in aliases.items()),
        col("source").cast("string").alias("source"),
        greatest(octet_length("text"), lit(min_bytes)).cast("bigint").alias("bytes"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    return sized_df, aliases


def _count_blocks_per_source(
    sized_df: DataFrame, block_bytes: int, round_fn: Callable
) -> dict[Source, int]:
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive.")
    sizes = sized_df.groupBy("source").agg(F.sum("bytes")).take(MAX_SOURCES + 1)
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"Cannot mix more than {MAX_SOURCES} sources; group them first."
        )
    sizes.sort(key=lambda row: (row.source is not None, row.source))
    return {source: round_fn(Fraction(size, block_bytes)) for source, size in sizes}


def _add_stream_offsets(sized_df: DataFrame) -> DataFrame:
    """Add each document's byte `offset` within its source's stream."""
    streams = OrderedGroups.of(sized_df, ["source"], ["draw"], wide=True)
    return streams.with_preceding(offset=(F.sum, "bytes")).rows().fillna(0, ["offset"])


def _join_schedule(
    blocks_df: DataFrame,
    block_counts: dict[Source, int],
    weights: Mapping[Source, float] | None,
    budget: float,
) -> DataFrame:
    """Build the Pfair schedule and left-join it to the rows by `source` and `block`."""
    target_weights = (
        compute_balanced_weights(block_counts, budget) if weights is None else weights
    )
    if any(not 0 <= weight < math.inf for weight in target_weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    sources = [
        source
        for source in block_counts
        if block_counts[source] and target_weights.get(source)
    ]
    shares = to_integer_weights([target_weights[source] for source in sources])
    total, spark = sum(shares), blocks_df.sparkSession
    num_slots = min(
        (block_counts[name] * total // share for name, share in zip(sources, shares)),
        default=0,
    )
    source_lookup = pa.table(
        {
            "name": pa.array(sources, pa.string()),
            "source_no": pa.array(range(len(sources)), pa.int64()),
            "weight": pa.array([share / total for share in shares], pa.float64()),
        }
    )
    source_lookup = broadcast_if_small(
        spark.createDataFrame(source_lookup), len(sources)
    )
    schedule_df = broadcast_if_small(
        stored(pfair.build_schedule(spark, shares, num_slots)), num_slots
    )
    return (
        blocks_df.join(source_lookup, expr("source <=> name"), "left")
        .join(schedule_df, ["source_no", "block"], "left")
        .fillna(0, ["weight"])
    )
