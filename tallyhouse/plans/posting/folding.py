"""Post requests that each update a single balance, using a fold in Spark SQL."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.functions.columns import let_bind

_BLOCK_SIZE = 64


def is_single_balance_scope(scope: Sequence[str]) -> bool:
    """Return whether the scope identifies a single balance, so each request has one step."""
    return {"country_id", "resource_no"} <= set(scope)


def post_by_fold(
    requests: DataFrame, accounts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Fold over each balance's requests as one array. The caller must ensure it fits in a task."""
    payload_columns = [name for name in requests.columns if name not in (*scope, "seq")]
    grouped_requests = (
        requests.select(*scope, struct("seq", *payload_columns).alias("request"))
        .unionByName(
            accounts.select(*scope, "balance", "cap"), allowMissingColumns=True
        )
        .groupBy(*scope)
        .agg(
            sort_array(collect_list("request")).alias("request"),
            *(F.max(name).alias(name) for name in ("balance", "cap")),
        )
        .filter(size("request") > 0)
    )
    request = col("request")
    balance_before = col("found")
    balances = _exclusive_scan(request, col("balance"), _next_balance).alias("found")
    return (
        grouped_requests.select(*scope, "cap", inline(arrays_zip(request, balances)))
        .select(
            *scope,
            "request.*",
            _reject_code(balance_before, request).alias("reject_code"),
            array(balance_before).alias("before"),
            array(_next_balance(balance_before, request)).alias("after"),
        )
        .select(*requests.columns, "reject_code", "before", "after")
    )


def _reject_code(balance: Column, request: Column) -> Column:
    step = request["steps"][0]
    is_below_minimum = coalesce(balance, lit(0)) < step["minimum"]
    is_rejected = is_below_minimum | (
        balance.isNull() & (step["if_absent"] == "refuse")
    )
    return when(is_rejected, step["code"]).otherwise(request["fault"])


def _next_balance(balance: Column, request: Column) -> Column:
    step = request["steps"][0]
    total = coalesce(balance, lit(0)) + step["rounded"]
    rounded = total - (step["is_half"] & (total <= 0)).cast("bigint")
    return (
        when(_reject_code(balance, request).isNotNull(), balance)
        .when(balance.isNotNull(), least(rounded, "cap"))
        .when(step["if_absent"] == "open", rounded)
    )


def _exclusive_scan(items: Column, initial: Column, merge: Callable) -> Column:
    """Return the accumulator value before each element of an array.

    Appending copies the array, so the scan runs in blocks: once to compute each block's initial
    value, and again within each block.
    """

    def scan(elements: Column, seed: Column, merge_fn: Callable) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return array_append(acc, merge_fn(element_at(acc, -1), item))

        return aggregate(
            F.slice(elements, 1, size(elements) - 1), array(seed), append_next
        )

    def scan_blocks(blocks: Column) -> Column:
        seeds = scan(blocks, initial, lambda acc, block: aggregate(block, acc, merge))
        return flatten(
            zip_with(blocks, seeds, lambda block, seed: scan(block, seed, merge))
        )

    block_starts = sequence(lit(1), size(items), lit(_BLOCK_SIZE))
    return let_bind(
        transform(block_starts, lambda start: F.slice(items, start, _BLOCK_SIZE)),
        scan_blocks,
    )
