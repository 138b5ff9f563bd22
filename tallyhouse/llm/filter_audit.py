"""Audit how the filters of a data cleaning pipeline interact under every possible ordering.

Each document is evaluated once against every filter, producing a failure bitmask. The corpus is
then aggregated to one count per part and mask, and all orderings are evaluated from those counts.

Each mask is encoded as a row of costs: 0 for a failed filter and infinity for a passed one. Each
ordering is encoded as a row of positions (its inverse permutation). The min-plus product of the two
matrices gives the step at which each ordering removes each mask, and the counts are scatter-added
to those steps.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from tallyhouse.llm.support import arrays
from tallyhouse.llm.support.frames import unique_column_name, expand_struct

MAX_FILTERS = 8
"""Bounds task memory: each part needs one value per mask and ordering, 256 x 40,320 at the limit."""

_TEXT_METRICS = (
    "n_words",
    "n_distinct_words",
    "n_code_points",
    "n_capitals",
    "n_symbols",
)


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    *,
    part: Column | str | None = None,
    losses: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Count the rows removed at each step of each filter ordering, per part of the corpus.

    A row passes a filter whose condition is null, and a null loss counts as 0. Rows are not
    deduplicated. Empty input has no parts and returns no rows. Only aggregates are shuffled.

    Args:
        docs: The rows to audit. Scanned once.
        filters: Mapping from filter name to the condition under which a row fails that filter.
        part: Grouping column, cast to string. Nulls and the default both map to the empty string.
        losses: Additional integer metrics to sum over removed rows, such as token counts or flags.
        orders: Orderings to compare, each listing every filter once. Defaults to all permutations.

    Returns:
        One row per `part`, `filter_order` (an array) and `step` (1-based), including zero counts.
        Each row has the step's `filter`, the rows `kept` after it, the rows `removed` by it and
        their `losses`, the rows that fail it but were already removed (`redundant`), the rows that
        fail only this filter (`unique_fails`), and the filter's `removed` count summed over all
        orderings (`shapley`).
    """
    filter_names, losses = list(filters), dict(losses or {})
    encoded_orders = _encode_orders(filter_names, orders)
    count_cols = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    if len({"part", "filter_order", "step", "filter", *count_cols}) < 4 + len(
        count_cols
    ):
        raise ValueError("A loss cannot have the name of another column of the audit.")

    mask_bits = (
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters.values())
    )
    part = lit("") if part is None else col(part) if isinstance(part, str) else part
    weight_exprs = [
        lit(1),
        *(zeroifnull(loss.cast("bigint")) for loss in losses.values()),
    ]
    weight_cols = [f"weight_{i}" for i in range(len(weight_exprs))]
    mask_totals = (
        docs.select(
            coalesce(part.cast("string"), lit("")), sum(mask_bits), *weight_exprs
        )
        .toDF("part", "mask", *weight_cols)
        .groupBy("part", "mask")
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
    )

    def audit_part(masks: pa.Table) -> pa.Table:
        totals = np.stack([masks[name].to_numpy() for name in weight_cols], axis=1)
        counts = _step_counts(masks["mask"].to_numpy(), totals, encoded_orders)
        order_idx, step_idx = np.divmod(
            np.arange(encoded_orders.size), len(filter_names)
        )
        step_filters = pa.array(filter_names).take(encoded_orders.ravel())
        return pa.table(
            {
                "part": pa.repeat(masks["part"][0], len(step_idx)),
                "filter_order": arrays.to_list_array(
                    order_idx, step_filters, len(encoded_orders)
                ).take(order_idx),
                "step": (step_idx + 1).astype(np.int32),
                "filter": step_filters,
                **{
                    name: values.ravel()
                    for name, values in zip(count_cols, counts, strict=True)
                },
            }
        )

    base_schema = "part string, filter_order array<string>, step int, filter string"
    schema = ", ".join([base_schema, *(f"`{name}` bigint" for name in count_cols)])
    return mask_totals.groupBy("part").applyInArrow(audit_part, schema)


def compute_order_costs(
    audit: DataFrame, cost_per_row: Mapping[str, float]
) -> DataFrame:
    """Compute the cost of each audited ordering, where a filter evaluates only the remaining rows.

    All orderings keep the same rows, so the cheapest is the best choice. A filter missing from
    `cost_per_row` raises an error, and an empty audit returns no rows.

    Returns:
        One row per `part` and `filter_order`, with its `cost` and its `rank` within the part (1 is
        cheapest). Costs are summed exactly to twelve decimal places, so orderings with equal cost
        share a rank.
    """
    cost_cases = (
        when(col("filter") == name, cost) for name, cost in cost_per_row.items()
    )
    missing_cost_error = raise_error(
        concat(lit("No cost is given for the filter "), "filter")
    )
    unit_cost = coalesce(*cost_cases, missing_cost_error).cast("decimal(21,12)")
    input_rows = expr("CAST(kept + removed AS decimal(16))")
    totals = audit.groupBy("part", "filter_order").agg(
        F.sum(unit_cost * input_rows).alias("cost")
    )
    rank = F.rank().over(Window.partitionBy("part").orderBy("cost"))
    return totals.withColumn("rank", rank).withColumn(
        "cost", col("cost").cast("double")
    )


def find_removal_steps(failures: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the 0-based removal step for each mask and ordering.

    Masks that pass every filter get the number of filters as a sentinel.

    Args:
        failures: Boolean matrix of whether each mask fails each filter.
        positions: The step at which each ordering applies each filter.
    """
    sentinel = failures.shape[1]
    costs = np.where(failures, 0, sentinel).astype(np.int8)
    steps = np.full((len(failures), len(positions)), sentinel, np.int8)
    for cost, position in zip(costs.T, positions.T.astype(np.int8)):
        np.minimum(steps, cost[:, None] + position, out=steps)
    return steps


def _step_counts(
    masks: np.ndarray, totals: np.ndarray, orders: np.ndarray
) -> list[np.ndarray]:
    """Return the audit's count arrays, each indexed by ordering and step.

    Each row of `totals` holds a mask's row count followed by its losses.
    """
    order_count, filter_count = orders.shape
    failures = (masks[:, None] >> np.arange(filter_count) & 1).astype(bool)
    positions = np.argsort(orders, axis=1)

    # An extra final step collects the rows that pass every filter.
    step_totals = np.zeros((order_count, filter_count + 1, totals.shape[1]), np.int64)
    redundant = np.zeros(orders.shape, np.int64)
    for failed, total, steps in zip(
        failures, totals, find_removal_steps(failures, positions)
    ):
        step_totals[np.arange(order_count), steps] += total
        redundant += total[0] * (
            failed[orders] & (steps[:, None] < np.arange(filter_count))
        )

    removed, *loss_totals = np.moveaxis(step_totals[:, :-1], 2, 0)
    kept = totals[:, 0].sum() - removed.cumsum(axis=1)
    unique_fails = totals[:, 0] @ (
        failures & (failures.sum(axis=1, keepdims=True) == 1)
    )
    shapley = np.take_along_axis(removed, positions, axis=1).sum(axis=0)
    return [
        kept,
        removed,
        redundant,
        unique_fails[orders],
        *loss_totals,
        shapley[orders],
    ]


def _encode_orders(
    filter_names: list[str], orders: Sequence[Sequence[str]] | None
) -> np.ndarray:
    if not 0 < len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    orders = list(permutations(filter_names) if orders is None else orders)
    if not orders or any(sorted(order) != sorted(filter_names) for order in orders):
        raise ValueError("Give at least one order, each naming every filter once.")
    return np.array([[filter_names.index(name) for name in order] for order in orders])


def add_text_metrics(docs: DataFrame, symbols: str = "#$%&*|") -> DataFrame:
    """Add the metrics used by common quality filters, computed over the full `text` of each row.

    The new columns are `n_words`, `n_distinct_words`, `n_code_points`, `n_capitals` (A to Z) and
    `n_symbols` (occurrences of the ASCII characters in `symbols`). Words are split on ASCII
    whitespace and are case-sensitive. Null text is treated as empty.
    """
    is_symbol = np.isin(np.arange(256), list(symbols.encode("ascii")))

    @arrow_udf(", ".join(f"{name} bigint" for name in _TEXT_METRICS))
    def text_metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_slices(batches):
            yield _compute_text_metrics(texts, is_symbol)

    return expand_struct(docs, text_metrics_udf("text"))


def _compute_text_metrics(texts: pa.Array, is_symbol: np.ndarray) -> pa.StructArray:
    row_ids, words = arrays.split_words(texts)
    row_word_keys = np.sort(row_ids << 32 | words.indices.to_numpy())
    data, offsets = arrays.to_byte_buffer(texts)

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    counts = [
        np.bincount(row_ids, minlength=len(texts)),
        np.bincount(
            row_word_keys[arrays.is_run_start(row_word_keys)] >> 32,
            minlength=len(texts),
        ),
        pc.utf8_length(texts),
        count_matching_bytes((data >= ord("A")) & (data <= ord("Z"))),
        count_matching_bytes(is_symbol[data]),
    ]
    return pa.StructArray.from_arrays(counts, _TEXT_METRICS)


def text_digest() -> Column:
    """Return the SHA-256 of `text` for exact duplicate detection, treating null as empty."""
    return unhex(sha2(coalesce("text", lit("")), 256))


def flag_duplicates(docs: DataFrame, digest_col: str = "digest") -> DataFrame:
    """Add `is_copy`, which is true if a row with a smaller `doc_id` has the same digest.

    Rows tied on the smallest id all count as originals, as do rows with a null id or digest. The
    join key includes the id, so even a very large duplicate group does not skew the join. `docs`
    is scanned twice.
    """
    original_digest_col = unique_column_name()
    min_id_col = unique_column_name()
    originals = (
        docs.groupBy(digest_col)
        .agg(F.min("doc_id"))
        .toDF(original_digest_col, min_id_col)
    )
    is_original = (col(digest_col) == col(original_digest_col)) & (
        col("doc_id") == col(min_id_col)
    )
    is_copy = isnull(min_id_col) & isnotnull("doc_id") & isnotnull(digest_col)
    flagged = docs.join(originals, is_original, "left").withColumn("is_copy", is_copy)
    return flagged.drop(original_digest_col, min_id_col)
