"""Close a round by deducting consumption from stock balances.

This is one of two ways to close a round; `audit` is the other. Use only one of them per round.
Each step takes a DataFrame with one row per balance and updates its `qty`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    nvl2,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.columns import whole
from tallyhouse.operators.economy import calendar, construction
from tallyhouse.operators.economy.ledger import build_ledger_entries
from tallyhouse.operators.economy.stock import (
    apply_building_lines,
    upsert_balances,
    with_resource_terms,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.session import run_concurrently
from tallyhouse.sources.history import read_round_entries, highest_id
from tallyhouse.sources.schemas import (
    BALANCE_KEY,
    COUNTRY_KEY,
    GAME_KEY,
    ROUND_KEY,
    State,
)
from tallyhouse.sources.snapshots import Changes


def get_closing_countries(countries: DataFrame, closing_rounds: DataFrame) -> DataFrame:
    """Return the active countries of the games in `closing_rounds`, joined to the closing round."""
    active = countries.filter("status = 'ACTIVO'")
    details = active.select(*COUNTRY_KEY, "status", "debt_counter", "city_blocks")
    return skew_safe_join(details, closing_rounds, GAME_KEY, "inner")


def build_opening_balances(
    state: State, closing_countries: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return the stock rows of the closing countries, each with an empty `charges` array."""
    countries = closing_countries.select(
        *COUNTRY_KEY, "city_blocks", "round_id", "round_no"
    )
    balances = with_resource_terms(
        state["stock"].join(countries, COUNTRY_KEY), state["game_resources"], rules
    )
    empty_charges = array().cast("array<struct<consumed bigint, shortfall bigint>>")
    return balances.withColumn("charges", empty_charges)


def apply_base_production(balances: DataFrame) -> DataFrame:
    """Add the base output of every resource whose kind is neither null nor PBN."""
    new_qty = least(col("qty") + col("base_output"), "cap")
    return balances.withColumn(
        "qty", when(col("kind") != "pbn", new_qty).otherwise(col("qty"))
    )


def apply_building_output(balances: DataFrame, buildings: DataFrame) -> DataFrame:
    """Charge upkeep, then add the output of buildings that have upkeep and paid it in full."""
    active = construction.upkeep_by_building(buildings, balances).filter("active")
    outputs = construction.get_listed_lines(buildings, "outputs", balances)
    credits = outputs.join(active, "building_id", "left_semi").withColumnRenamed(
        "amount", "delta"
    )
    after_upkeep = construction.debit_upkeep(balances, buildings)
    return apply_building_lines(
        after_upkeep, credits, construction.explode_building_lines(buildings, "outputs")
    )


def consume_with_shortfall(
    balances: DataFrame, owed: Column, grant: int = 0
) -> DataFrame:
    """Deduct `owed`, up to the available balance, and add `grant` in the same update.

    Appends the `consumed` amount and the `shortfall` to `charges`. Rows where `owed` is null are
    left unchanged.
    """
    consumed = least(owed, "qty")
    charge = struct(consumed.alias("consumed"), (owed - consumed).alias("shortfall"))
    updates = {
        "qty": least(col("qty") - consumed + grant, "cap"),
        "charges": concat("charges", array(charge)),
    }
    return balances.withColumns(
        {name: nvl2(owed, value, name) for name, value in updates.items()}
    )


def apply_city_consumption(balances: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """At checkpoints, charge one unit of every consumer good per city block."""
    owed = when(rules.at_checkpoint() & (col("kind") == "consumo"), col("city_blocks"))
    for _ in range(rules.city_charges):
        balances = consume_with_shortfall(balances, owed)
    return balances


def apply_pbn_cycle(balances: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """At checkpoints, charge every PBN balance its quota and grant it the next allowance."""
    is_due = rules.at_checkpoint() & (col("kind") == "pbn")
    return consume_with_shortfall(
        balances, when(is_due, rules.pbn_quota), rules.pbn_grant
    )


def get_previous_debts(
    state: State, closing_rounds: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return each balance's `old_debt`, reading only the round one period before a closing checkpoint."""
    previous_checkpoints = closing_rounds.filter(rules.at_checkpoint()).select(
        *GAME_KEY, (col("round_no") - rules.period).alias("round_no")
    )
    previous_rounds = (
        state["rounds"]
        .join(previous_checkpoints, [*GAME_KEY, "round_no"])
        .select(*ROUND_KEY)
    )
    debts = read_round_entries(state, previous_rounds).filter("debt != 0")
    return debts.groupBy(*BALANCE_KEY).agg(F.sum("debt").alias("old_debt"))


def build_charge_entries(
    balances: DataFrame, previous_debts: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Build one ledger entry per charge, adding the surcharged previous debt to any shortfall."""
    shortfall = col("shortfall")
    total_debt = whole(shortfall + coalesce("old_debt", lit(0)) * rules.surcharge)
    debt = when(shortfall > 0, total_debt).otherwise(shortfall)
    return (
        balances.select(*BALANCE_KEY, "round_id", inline("charges"))
        .join(previous_debts, BALANCE_KEY, "left")
        .withColumns({"entry_kind": lit("charge"), "debt": debt})
        .drop("shortfall", "old_debt")
    )


def debt_counter(
    closing_countries: DataFrame, balances: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Increment a country's debt counter if it had a shortfall, or reset it if it paid in full.

    With `count_each_charge`, the counter is updated after every charge: consumer goods, then PBN.
    """
    charges = balances.select(*BALANCE_KEY, "kind", posexplode("charges")).selectExpr(
        *COUNTRY_KEY,
        "struct(kind, pos, resource_no) AS place",
        "col.shortfall > 0 AS short"
    )
    if not rules.count_each_charge:
        charges = charges.groupBy(*COUNTRY_KEY).agg(bool_or("short").alias("short"))
        streaks = charges.selectExpr(
            *COUNTRY_KEY, "NOT short AS was_reset", "bigint(short) AS run"
        )
    else:
        last_paid = F.max(when(~col("short"), col("place"))).alias("last_paid")
        streaks = (
            skew_safe_join(
                charges, charges.groupBy(*COUNTRY_KEY).agg(last_paid), COUNTRY_KEY
            )
            .groupBy(*COUNTRY_KEY, isnotnull("last_paid").alias("was_reset"))
            .agg(expr("count_if(last_paid IS NULL OR place > last_paid) AS run"))
        )
    counter = expr("if(was_reset, 0, debt_counter) + nvl(run, 0)")
    updated = closing_countries.join(streaks, COUNTRY_KEY, "left").withColumn(
        "debt_counter", counter
    )
    return updated.drop("was_reset", "run")


def eliminate_by_counter(
    closing_countries: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """At checkpoints, eliminate the countries whose debt counter has reached the limit."""
    is_eliminated = rules.at_checkpoint() & (col("debt_counter") >= rules.strikes)
    return closing_countries.withColumn(
        "status", when(is_eliminated, "ELIMINADO").otherwise(col("status"))
    )


def run_production_steps(
    state: State, closing_countries: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return balances after the steps run every round: base production, upkeep and building output."""
    balances = materialize(
        apply_base_production(build_opening_balances(state, closing_countries, rules))
    )
    return apply_building_output(balances, state["buildings"])


def settle_round(
    state: State,
    as_of: datetime,
    rules: Rules = STANDARD,
    games: DataFrame | None = None,
) -> Changes:
    """Close the open round of `games` (all games by default) for their active countries.

    Runs production, upkeep and building output and, at checkpoints, consumption, debt and
    elimination. The round is marked as ended at `as_of`, so it cannot be closed again. The
    `settled_balances` report contains each resulting balance with its country's debt counter and
    status, and `posted_entries` contains the new ledger entries.
    """
    closing_rounds = materialize(calendar.get_open_rounds(state["rounds"], games))
    closing_countries = get_closing_countries(state["countries"], closing_rounds)

    def compute_balances() -> DataFrame:
        after_production = run_production_steps(state, closing_countries, rules)
        return materialize(
            apply_pbn_cycle(apply_city_consumption(after_production, rules), rules)
        )

    balances, previous_debts, max_entry_id = run_concurrently(
        closing_rounds.sparkSession,
        [
            compute_balances,
            lambda: materialize(get_previous_debts(state, closing_rounds, rules)),
            lambda: highest_id(state, "ledger"),
        ],
    )
    charges = materialize(build_charge_entries(balances, previous_debts, rules))
    country_updates = eliminate_by_counter(
        debt_counter(closing_countries, balances, rules), rules
    )
    country_updates = country_updates.select(*COUNTRY_KEY, "debt_counter", "status")

    game_updates = closing_rounds.select(
        *GAME_KEY, col("round_no").alias("current_turn")
    )
    charge_totals = charges.groupBy(*BALANCE_KEY).agg(
        *(F.sum(c).alias(c) for c in ("consumed", "debt"))
    )
    settled = (
        balances.join(charge_totals, BALANCE_KEY, "left")
        .join(country_updates, COUNTRY_KEY)
        .select(*BALANCE_KEY, "qty", "consumed", "debt", "debt_counter", "status")
    )
    return Changes(
        replace={
            "stock": upsert_balances(state["stock"], balances),
            "countries": _apply_updates(
                state["countries"], country_updates, COUNTRY_KEY
            ),
            "games": _apply_updates(state["games"], game_updates, GAME_KEY),
            "rounds": calendar.end_rounds(state["rounds"], closing_rounds, as_of),
        },
        append={"ledger": build_ledger_entries(charges, max_entry_id)},
        reports={"settled_balances": settled, "posted_entries": charges},
    )


def _apply_updates(
    target: DataFrame, updates: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Overwrite columns of `target` with the values from `updates` in rows matching on `join_keys`."""
    update_cols = [name for name in updates.columns if name not in join_keys]
    joined = target.join(
        updates.select(*join_keys, struct(*update_cols).alias("new")), join_keys, "left"
    )
    values = {name: nvl2("new", col("new")[name], name) for name in update_cols}
    return joined.withColumns(values).select(target.columns)
