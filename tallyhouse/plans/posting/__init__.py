"""Post atomic requests to account balances in call order.

Whether a request is accepted depends on the requests before it, since a rejected request leaves
balances unchanged. The result always matches sequential posting. The strategy depends on the size
of the scope, the set of requests that can affect each other (a game, a country or one balance).
Scopes that fit in a task are replayed sequentially, all in one shuffle (`replay`), and
single-balance scopes are handled entirely in Spark SQL (`folding`). Larger scopes are distributed
across all executors and solved by fixed-point iteration (`passes`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.plans.posting.passes import post_iteratively
from tallyhouse.plans.posting.replay import replay
from tallyhouse.plans.posting.steps import STOCK, accounts_used, movements, step
from tallyhouse.plans.scratch import as_table
from tallyhouse.plans.skew import GroupSizes

__all__ = ["STOCK", "accounts_used", "movements", "post_in_order", "step"]


def post_in_order(
    requests: DataFrame, accounts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Apply the steps of each request that has no fault and no rejected step.

    Args:
        requests: Rows with `game_id`, the scope columns, a `seq` that is unique within the scope,
            an array of `steps`, and an optional `fault`, used as the reject code if no step is
            rejected. This input is read more than once, so it should be cheap to compute.
        accounts: The opening `balance` and the `cap` of each account. A null or missing row means
            there is none. An account's row may be duplicated, up to once per step on that account.
        scope: The account key columns shared by all steps of a request, including `game_id`.

    Returns:
        The requests with their `reject_code`, and the balance `before` and `after` each step.
    """
    sizes = GroupSizes.measure(requests, scope)
    if sizes.all_fit:
        return replay(requests, accounts, scope)
    accounts = as_table(accounts)
    small_results = replay(sizes.small(requests), sizes.small(accounts), scope)
    large_inputs = as_table(sizes.large(requests)), as_table(
        sizes.large(accounts).distinct()
    )
    return small_results.unionByName(post_iteratively(*large_inputs, scope))
