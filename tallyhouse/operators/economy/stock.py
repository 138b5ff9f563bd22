"""Stock balance updates and storage caps.

The cap is applied after every balance update, including debits, but not to the movement that
creates the balance. Resources that are not listed for their game have no cap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    least,
    lit,
    max_by,
    posexplode,
    when,
)

from tallyhouse.operators.economy.ledger import is_countable_consumption
from tallyhouse.plans import posting
from tallyhouse.plans.balances import capped_balance, aggregate_movements, with_history
from tallyhouse.plans.ordering import OrderedGroups
from tallyhouse.plans.scratch import materialize
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.sources.schemas import BALANCE_KEY, COUNTRY_KEY, RESOURCE_KEY, State


def get_storage_caps(resources: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the storage `cap` of each listed resource."""
    return resources.select(*RESOURCE_KEY, rules.storage_cap().alias("cap"))


def with_resource_terms(
    stock: DataFrame, resources: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Enrich stock rows with resource attributes. `cap` is null iff the resource is unlisted."""
    attributes = resources.select(
        *RESOURCE_KEY,
        "kind",
        "production_limit",
        "base_output",
        rules.storage_cap().alias("cap"),
    )
    return stock.join(attributes, RESOURCE_KEY, "left")


def apply_building_lines(
    balances: DataFrame, lines: DataFrame, sample_source: DataFrame
) -> DataFrame:
    """Add each line's `delta` to its balance's `qty`, applying the cap after every line.

    Lines are applied in ascending building id order, nulls last. Their uncapped sum is returned
    in `moved`.

    Args:
        balances: Stock rows with their `cap`. Rows with no matching lines keep their `qty`.
        lines: The movements to apply.
        sample_source: The rows that `lines` was derived from, which are cheaper to sample.
    """
    sort_keys = [isnull("building_id"), "building_id"]
    history = aggregate_movements(
        OrderedGroups.of(lines, BALANCE_KEY, sort_keys, sample_source)
    )
    return (
        balances.drop("moved")
        .join(history, BALANCE_KEY, "left")
        .withColumn("qty", capped_balance("qty"))
        .fillna(0, ["moved"])
        .drop("peak")
    )


def cap_storage(
    ledger: DataFrame, stock: DataFrame, resources: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Apply the ledger to stock in posting order and report the amount the cap clips per entry.

    Audit entries duplicate consumption that is already posted, so they do not affect balances.
    """
    movements = (
        ledger.filter(is_countable_consumption() & (col("produced") != col("consumed")))
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in BALANCE_KEY))
        .select(
            "entry_id", *BALANCE_KEY, (col("produced") - col("consumed")).alias("delta")
        )
    )
    history = with_history(OrderedGroups.of(movements, BALANCE_KEY, ["entry_id"]))
    uncapped = capped_balance("qty") + col("delta")
    balance = least(uncapped, "cap")
    return history.join(
        with_resource_terms(stock, resources, rules), BALANCE_KEY
    ).select(
        "entry_id",
        *BALANCE_KEY,
        col("delta").alias("movement"),
        balance.alias("balance"),
        (uncapped - balance).alias("clipped"),
    )


def build_claim_step_sql(book: str, item: str, is_taken: str, reject_code: str) -> str:
    """Build SQL for a uniqueness step that allows one accepted request per country and item.

    The step requires an account balance of at least 0 and leaves it at -1. If `is_taken` is true,
    every request for the item fails.
    """
    minimum = f"if({is_taken}, 1, 0)"
    return posting.step(
        item, "-1", "'open'", book=book, minimum=minimum, code=reject_code
    )


def post_requests(
    requests: DataFrame, state: State, scope: Sequence[str], rules: Rules = STANDARD
) -> DataFrame:
    """Post requests to the state's stock, subject to the storage cap; see `posting.post_in_order`."""
    # Leave `book` out of the distinct keys so that the join to stock can reuse the same shuffle.
    accounts = (
        requests.select("game_id", inline("steps"))
        .filter(col("book") == posting.STOCK)
        .select(*BALANCE_KEY)
        .distinct()
        .withColumn("book", lit(posting.STOCK))
        .join(state["stock"], BALANCE_KEY, "left")
        .join(get_storage_caps(state["game_resources"], rules), RESOURCE_KEY, "left")
        .withColumnRenamed("qty", "balance")
    )
    return posting.post_in_order(requests, accounts, scope)


def get_closing_balances(posted: DataFrame) -> DataFrame:
    """Return the final `qty` and the number of `movements` for each updated stock balance."""
    grouped = (
        posting.movements(posted)
        .filter(col("book") == posting.STOCK)
        .groupBy(*BALANCE_KEY)
    )
    return grouped.agg(
        max_by("after", "place").alias("qty"), count("*").alias("movements")
    )


def upsert_balances(stock: DataFrame, balances: DataFrame) -> DataFrame:
    """Upsert `balances` into the stock table, updating `qty` and inserting missing rows."""
    balances = balances.select(stock.columns)
    return stock.join(balances, BALANCE_KEY, "left_anti").unionByName(balances)


def upsert_stock(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Merge the legs of all trades into stock, ordered by trade id and then by leg position.

    A missing balance is inserted only if the country exists and the resource is listed. Each
    output row reports whether it was inserted, updated or kept, and how many legs were applied.
    """
    known_countries = state["countries"].select(*COUNTRY_KEY, lit(True).alias("known"))
    listed_resources = state["game_resources"].select(
        *RESOURCE_KEY, lit(True).alias("listed")
    )
    step_sql = posting.step(
        "resource_no",
        "if(direction = 'ENVIO', -qty, qty)",
        "if(known AND listed, 'open', 'skip')",
    )
    requests = (
        trade_legs(state["trades"])
        .filter(col("direction").isin("ENVIO", "RECEPCION"))
        .dropna(subset=COUNTRY_KEY)
        .join(known_countries, COUNTRY_KEY, "left")
        .join(listed_resources, RESOURCE_KEY, "left")
        .selectExpr(
            *BALANCE_KEY,
            "struct(trade_id, leg_no) AS seq",
            "string(NULL) AS fault",
            f"array({step_sql}) AS steps",
        )
    )
    closing_balances = get_closing_balances(
        post_requests(materialize(requests), state, BALANCE_KEY, rules)
    )
    outcome = when(isnull("qty"), "kept").when(isnull("old_qty"), "inserted")
    return (
        state["stock"]
        .withColumnRenamed("qty", "old_qty")
        .join(closing_balances, BALANCE_KEY, "full")
        .select(
            *BALANCE_KEY,
            coalesce("qty", "old_qty").alias("qty"),
            outcome.otherwise("updated").alias("outcome"),
            coalesce("movements", lit(0)).alias("legs_applied"),
        )
    )


def trade_legs(trades: DataFrame) -> DataFrame:
    """Explode trades into one row per leg, with a 1-based `leg_no`, `country_id` and `partner_id`."""

    def select_by_side(if_origin: str, if_destination: str) -> Column:
        return expr(
            f"CASE side WHEN 'origin' THEN {if_origin} WHEN 'destination' THEN {if_destination} END"
        )

    legs = trades.select("*", posexplode("legs").alias("index", "leg")).select(
        "*", "leg.*"
    )
    return legs.withColumns(
        {
            "leg_no": (col("index") + 1).cast("bigint"),
            "country_id": select_by_side("origin_id", "destination_id"),
            "partner_id": select_by_side("destination_id", "origin_id"),
        }
    ).drop("legs", "leg", "index")
