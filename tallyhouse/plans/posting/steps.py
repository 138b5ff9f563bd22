"""Request steps, each of which validates and updates the balance of one account."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, isnotnull, isnull, posexplode
from pyspark.sql.types import LongType

ACCOUNT_KEY = ["game_id", "country_id", "book", "resource_no"]
STOCK = "stock"
"""The `book` value (account type) for resource accounts."""


def step(
    item: str,
    amount: str,
    if_absent: str,
    *,
    country: str = "country_id",
    book: str = STOCK,
    minimum: str = "NULL",
    code: str = "REFUSED",
) -> str:
    """Build the SQL struct expression for one request step.

    `book` and `code` are plain strings; all other arguments are SQL expressions. A request may
    reference an account more than once only if it sets no `minimum` on that account and uses the
    same `if_absent` policy each time.

    Args:
        item: The resource number or, for other account types, the ID of the tracked item.
        amount: The amount to add. The new balance is rounded half away from zero, then capped.
        if_absent: The policy for an account with no balance: 'refuse' rejects the request, 'skip'
            ignores the step, and 'open' creates the account without a cap.
        country: The country that owns the account.
        book: The account type.
        minimum: The minimum balance required before the request. A missing balance counts as 0.
        code: The request's reject code if this is its first failing step.
    """
    # Balances are integers, so round the amount up front. Only .5 ties depend on the new balance's sign.
    amount_plus_half = f"({amount}) + 0.5"
    return f"""named_struct(
        'country_id', bigint({country}), 'book', '{book}', 'resource_no', bigint({item}),
        'rounded', bigint(floor({amount_plus_half})), 'is_half', floor({amount_plus_half}) = {amount_plus_half},
        'if_absent', {if_absent}, 'minimum', bigint(ceil({minimum})), 'code', '{code}')"""


def accounts_used(requests: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct accounts referenced by the request steps, including the `scope` columns."""
    extra_cols = [name for name in scope if name not in ACCOUNT_KEY]
    steps = requests.select("game_id", *extra_cols, inline("steps"))
    return steps.select(*ACCOUNT_KEY, *extra_cols).distinct()


def movements(posted_requests: DataFrame) -> DataFrame:
    """Return one row per applied step: account key, `place` (sort key), `before` and `after` balances."""
    steps = posexplode(arrays_zip("steps", "before", "after"))
    sort_key_expr = "struct(seq, pos)"
    if posted_requests.schema["seq"].dataType == LongType():
        # Spark can only aggregate to the first or last row without a sort if the sort key is numeric.
        sort_key_expr = f"nvl(cast(seq AS decimal(20, 0)), -{2**64}) * {2**31} + pos"
    return (
        posted_requests.filter(isnull("reject_code"))
        .select("game_id", "seq", steps)
        .selectExpr("game_id", f"{sort_key_expr} AS place", "col.*", "col.steps.*")
        .filter(isnotnull("after"))
        .select(*ACCOUNT_KEY, "place", "before", "after")
    )
