"""Applying construction, barter and award requests to the state, in call order.

Each kind of request is first planned with joins: its steps, and any fault that needs no balance.
All steps are then posted together, and the new buildings, trades and medals follow from the
verdicts. The verdicts are kept in the table `request_log`, so that a request that is delivered
again to a later run is not applied twice.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    when,
)

from tallyhouse.operators.economy import achievements, barter, construction, stock
from tallyhouse.operators.economy.intake import (
    deduplicate_requests,
    exclude_logged_rows,
)
from tallyhouse.plans.ordering import assign_ids
from tallyhouse.plans.posting import STOCK, post_in_order
from tallyhouse.plans.scratch import as_table, materialize
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.session import run_concurrently
from tallyhouse.sources.history import highest_id
from tallyhouse.sources.schemas import (
    BALANCE_KEY,
    COUNTRY_KEY,
    GAME_KEY,
    ID_COLUMNS,
    State,
    conform_to_schema,
)
from tallyhouse.sources.snapshots import Changes

_PLANNERS = {
    "build": construction.plan_builds,
    "barter": barter.plan_barters,
    "award": achievements.plan_awards,
}
_REQUEST_LOG_COLUMNS = ["seq", "kind", "game_id", "country_id", "reject_code"]


def build_infrastructure(
    state: State, requests: DataFrame, rules: Rules = STANDARD
) -> Changes:
    """Price each construction order, check funds and uniqueness, debit stock and add the building.

    The report `outcomes` has each order's verdict, new building, price and remaining balances.
    """
    judged, changes = _process_requests(state, requests, ["build"], rules)
    orders, buildings = _record_builds(state, judged)
    outcomes = _union_rejected(orders, judged).select(
        "seq",
        "reject_code",
        "building_id",
        _sum_stock_steps("-step.steps.rounded").alias("spent"),
        _sum_stock_steps("nvl(step.after, 0)").alias("remaining"),
    )
    return changes | buildings | Changes(reports={"outcomes": outcomes})


def settle_barters(
    state: State, requests: DataFrame, as_of: datetime, rules: Rules = STANDARD
) -> Changes:
    """Settle barters, each all or nothing. Goods received can pay for a later barter.

    The report `outcomes` has each barter's verdict, new trade and the four balances it leaves.
    """
    judged, changes = _process_requests(state, requests, ["barter"], rules)
    barters, trades = _record_barters(state, judged, as_of)
    balances = barter.balances_by_party(when(isnull("reject_code"), col("after")))
    outcomes = _union_rejected(barters, judged).select(
        "seq", "reject_code", "trade_id", *balances
    )
    return changes | trades | Changes(reports={"outcomes": outcomes})


def award_achievements(
    state: State, requests: DataFrame, as_of: datetime, rules: Rules = STANDARD
) -> Changes:
    """Award each achievement once per country and credit its reward; one bad item rejects it.

    The report `outcomes` has each award's verdict, its player and the net amount credited.
    """
    unseen = exclude_logged_rows(requests, state, "request_log", "seq")
    judged = as_table(achievements.evaluate_awards(unseen, state, rules))
    items = judged.select(*GAME_KEY, "seq", inline("credits")).select("*", "step.*")
    credits = items.selectExpr(
        *BALANCE_KEY,
        "struct(seq, item_no) AS seq",
        "string(NULL) AS fault",
        "array(step) AS steps",
    )
    accounts = items.select(*BALANCE_KEY, "book", "balance", "cap")
    posted = as_table(post_in_order(credits, accounts, BALANCE_KEY))
    credited = posted.groupBy("seq.seq").agg(
        F.sum(_net_stock_change()).alias("credited")
    )
    outcomes = judged.join(credited, "seq", "left").selectExpr(
        "seq",
        "reject_code",
        "alias",
        "if(reject_code IS NULL, nvl(credited, 0), NULL) AS credited",
    )
    changes = _build_stock_and_log_changes(
        state, requests, judged, posted
    ) | _record_awards(state, judged, as_of)
    return changes | Changes(reports={"outcomes": outcomes})


def process_request_log(
    state: State, requests: DataFrame, as_of: datetime, rules: Rules = STANDARD
) -> Changes:
    """Apply all three kinds of request to one stock, so that a reward can pay for a building.

    The report `outcomes` has each request's verdict, the building or trade that it made, and the
    net change of all the balances that it moved.
    """
    judged, changes = _process_requests(state, requests, list(_PLANNERS), rules)
    judged = judged.withColumn("stock_change", _net_stock_change()).drop(
        "steps", "before", "after"
    )
    (orders, buildings), (barters, trades) = run_concurrently(
        judged.sparkSession,
        [
            lambda: _record_builds(state, judged),
            lambda: _record_barters(state, judged, as_of),
        ],
    )
    medals = _record_awards(state, judged, as_of)
    outcomes = (
        judged.filter("kind = 'award' OR reject_code IS NOT NULL")
        .unionByName(orders, allowMissingColumns=True)
        .unionByName(barters, allowMissingColumns=True)
        .select(*_REQUEST_LOG_COLUMNS, "building_id", "trade_id", "stock_change")
    )
    return (
        changes | buildings | trades | medals | Changes(reports={"outcomes": outcomes})
    )


def _process_requests(
    state: State, requests: DataFrame, kinds: Sequence[str], rules: Rules
) -> tuple[DataFrame, Changes]:
    """Judge the new requests of the given kinds, and update the stock and the log.

    Only steps are planned and posted. The whole requests are joined once, to the verdicts, and
    stored by column, as most of their readers need only a few.
    """
    unseen = exclude_logged_rows(requests, state, "request_log", "seq")
    # Only barters link one country's balances to another's.
    scope = GAME_KEY if "barter" in kinds else COUNTRY_KEY
    plans = (_PLANNERS[kind](unseen, state) for kind in kinds)
    steps = (plan.select(*scope, "seq", "fault", "steps") for plan in plans)
    # As one union, the kinds would share the tasks by their bytes rather than by their work.
    planned = run_concurrently(
        requests.sparkSession, [partial(materialize, rows) for rows in steps]
    )
    posted = stock.post_requests(reduce(DataFrame.union, planned), state, scope, rules)
    judged = as_table(
        deduplicate_requests(unseen, *kinds).join(_summarize_outcomes(posted), "seq")
    )
    return judged, _build_stock_and_log_changes(state, requests, judged, judged)


def _summarize_outcomes(posted: DataFrame) -> DataFrame:
    """Each request's verdict and, if it was accepted, what its steps moved, without their terms."""
    kept = ["country_id", "book", "resource_no", "rounded"]
    steps = arrays_zip(*(col("steps")[name].alias(name) for name in kept))
    moved = {"steps": steps, "before": col("before"), "after": col("after")}
    if_accepted = (
        when(isnull("reject_code"), moved[name]).alias(name) for name in moved
    )
    return posted.select("seq", "reject_code", *if_accepted)


def _build_stock_and_log_changes(
    state: State, requests: DataFrame, judged: DataFrame, posted: DataFrame
) -> Changes:
    rejected = judged.filter(isnotnull("reject_code")).select(
        *requests.columns, "reject_code"
    )
    # Never null, but saying so gives both uses of the balances one plan, and so one shuffle.
    is_filled = " AND ".join(f"{name} IS NOT NULL" for name in state["stock"].columns)
    closing = stock.get_closing_balances(posted).filter(is_filled)
    return Changes(
        replace={"stock": stock.upsert_balances(state["stock"], closing)},
        append={"request_log": judged.select(_REQUEST_LOG_COLUMNS)},
        reports={"rejected_requests": rejected},
    )


def _sum_stock_steps(value: str) -> Column:
    """The sum of SQL `value` over each `step` on stock of an accepted request, else null."""
    on_stock = (
        f"filter(arrays_zip(steps, before, after), step -> step.steps.book = '{STOCK}')"
    )
    total = expr(f"aggregate({on_stock}, 0L, (total, step) -> total + ({value}))")
    return when(isnull("reject_code"), total)


def _net_stock_change() -> Column:
    return _sum_stock_steps("nvl(step.after, 0) - nvl(step.before, 0)")


def _assign_accepted_ids(
    judged: DataFrame, kind: str, state: State, table: str
) -> DataFrame:
    """The accepted requests of one kind, which continue the table's ids in call order."""
    accepted = judged.filter((col("kind") == kind) & isnull("reject_code"))
    return materialize(
        assign_ids(accepted, highest_id(state, table), ID_COLUMNS[table], ["seq"])
    )


def _union_rejected(accepted: DataFrame, judged: DataFrame) -> DataFrame:
    return accepted.unionByName(
        judged.filter(isnotnull("reject_code")), allowMissingColumns=True
    )


def _record_builds(state: State, judged: DataFrame) -> tuple[DataFrame, Changes]:
    orders = _assign_accepted_ids(judged, "build", state, "buildings")
    no_lines = dict.fromkeys(["initial_costs", "upkeep_costs", "outputs"], array())
    built = orders.withColumns(no_lines)
    return orders, Changes(append={"buildings": conform_to_schema(built, "buildings")})


def _record_barters(
    state: State, judged: DataFrame, as_of: datetime
) -> tuple[DataFrame, Changes]:
    barters = _assign_accepted_ids(judged, "barter", state, "trades")
    return barters, Changes(append={"trades": barter.barters_to_trades(barters, as_of)})


def _record_awards(state: State, judged: DataFrame, as_of: datetime) -> Changes:
    awarded = judged.filter("kind = 'award' AND reject_code IS NULL")
    countries = achievements.append_achievements(state["countries"], awarded, as_of)
    return Changes(replace={"countries": countries})
