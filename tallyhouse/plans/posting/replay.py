"""Post requests sequentially, with a bounded number of requests per scope in each task."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, max_by, struct

from tallyhouse.plans import in_task
from tallyhouse.plans.ordering import with_row_number
from tallyhouse.plans.posting.folding import post_by_fold, is_single_balance_scope
from tallyhouse.plans.posting.steps import ACCOUNT_KEY, accounts_used, movements
from tallyhouse.plans.scratch import union_materialized, as_table
from tallyhouse.plans.skew import task_rows

_RESULT_SCHEMA = "reject_code string, before array<bigint>, after array<bigint>"


def replay(requests: DataFrame, accounts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replay each scope in one task. Account rows have a null `seq`, so they sort first."""
    if is_single_balance_scope(scope):
        return post_by_fold(requests, accounts, scope)
    opening_balances = accounts.select(
        *scope, struct(*ACCOUNT_KEY[1:], "balance", "cap").alias("opening")
    )
    return (
        requests.unionByName(opening_balances, allowMissingColumns=True)
        # Arrow takes quadratic time to write a long run of null lists.
        .withColumn("steps", coalesce("steps", array()))
        .repartition(*scope)
        .sortWithinPartitions(*scope, "seq")
        .mapInArrow(
            partial(in_task.replay, scope=scope),
            f"{requests.schema.toDDL()}, {_RESULT_SCHEMA}",
        )
    )


def relay(requests: DataFrame, accounts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replay all scopes in parallel, carrying balances forward from each chunk to the next."""
    chunk_no = expr(f"(chunk_no - 1) div {task_rows(requests.sparkSession)}")
    numbered = with_row_number(requests, scope, ["seq"], "chunk_no")
    chunked = as_table(
        numbered.withColumn("chunk_no", chunk_no), partition_by="chunk_no"
    )
    posted_chunks = []
    for chunk_index in range(chunked.agg(F.max("chunk_no")).first()[0] + 1):
        if posted_chunks:
            accounts = as_table(_carry_forward_balances(accounts, posted_chunks[-1]))
        chunk = chunked.filter(col("chunk_no") == chunk_index).drop("chunk_no")
        chunk_accounts = accounts.join(accounts_used(chunk, scope), ACCOUNT_KEY)
        posted_chunks.append(as_table(replay(chunk, chunk_accounts, scope)))
    return union_materialized(posted_chunks)


def _carry_forward_balances(accounts: DataFrame, posted: DataFrame) -> DataFrame:
    """Upsert the closing balances of the posted requests into `accounts`."""
    closing_balances = (
        movements(posted)
        .groupBy(*ACCOUNT_KEY)
        .agg(max_by("after", "place").alias("closing"))
    )
    balance = coalesce("closing", "balance").alias("balance")
    return accounts.join(closing_balances, ACCOUNT_KEY, "full").select(
        *ACCOUNT_KEY, balance, "cap"
    )
