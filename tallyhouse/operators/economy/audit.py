"""Close a round from the ledger, auditing consumption without debiting it from stock.

This is one of two ways to close a round; `settlement` is the other. Use only one of them per
round. Entries already posted by an interrupted close are detected and not posted again.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    nvl2,
    row_number,
    size,
    when,
)

from tallyhouse.functions.columns import all_matching_codes
from tallyhouse.operators.economy import calendar, construction, debt, quotas
from tallyhouse.operators.economy.ledger import (
    AMOUNT_COLUMNS,
    CLOSE_ENTRY_KINDS,
    POSTING_KEY,
    is_countable_consumption,
    mark_posted,
    build_ledger_entries,
    unposted,
)
from tallyhouse.operators.economy.stock import (
    apply_building_lines,
    upsert_balances,
    with_resource_terms,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import prefilter_by_keys, skew_safe_join
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.session import run_concurrently
from tallyhouse.sources.history import read_round_entries, highest_id
from tallyhouse.sources.schemas import (
    BALANCE_KEY,
    COUNTRY_KEY,
    GAME_KEY,
    RESOURCE_KEY,
    ROUND_KEY,
    State,
    conform_to_schema,
)
from tallyhouse.sources.snapshots import Changes

_ENTRY_COLUMNS = [*POSTING_KEY, *AMOUNT_COLUMNS, "suspended"]


def get_balances_to_close(
    state: State, closing_rounds: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return the stock rows of the games being closed, with resource terms and closing round."""
    stock = skew_safe_join(state["stock"], closing_rounds, GAME_KEY, "inner")
    return with_resource_terms(stock, state["game_resources"], rules)


def _entries(df: DataFrame) -> DataFrame:
    return (
        conform_to_schema(df, "ledger").select(_ENTRY_COLUMNS).fillna(0, AMOUNT_COLUMNS)
    )


def _build_production_entries(df: DataFrame, kind: str) -> DataFrame:
    produced = col("amount")
    suspended = when(produced > 0, produced > col("production_limit"))
    entry_cols = {"entry_kind": lit(kind), "produced": produced, "suspended": suspended}
    return _entries(df.withColumns(entry_cols))


def build_output_entries(state: State, balances: DataFrame) -> DataFrame:
    """Build an entry per production building output line for which the owner has a balance."""
    production_types = state["asset_types"].filter(
        "family = 'building' AND category = 'produccion'"
    )
    buildings = state["buildings"].join(production_types, "type_id", "left_semi")
    output_lines = construction.explode_building_lines(buildings, "outputs").join(
        balances, BALANCE_KEY
    )
    return _build_production_entries(output_lines, "output")


def build_grant_entries(balances: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Build a grant entry for each PBN balance whose closing round is a checkpoint."""
    eligible = balances.filter(rules.at_checkpoint() & (col("kind") == "pbn"))
    return _build_production_entries(
        eligible.withColumn("amount", lit(rules.pbn_grant)), "grant"
    )


def _aggregate_balance_history(
    recent_state: State, due_quotas: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the per-balance history needed to close a checkpoint, in a single aggregation.

    Returns the amount `consumed` in the period, the round numbers of recent checkpoints with debt
    (`in_debt_at`), and whether an interrupted close already audited the quota (`is_audited`).
    Balances for resources with no quota in `due_quotas` may be omitted.
    """
    in_period = rules.checkpoint_no() == col("closing_no")
    in_debt = rules.at_checkpoint() & (col("debt") > 0)
    # Use one max per checkpoint, because collect_set would make Spark sort all entries.
    debt_rounds = [
        F.max(when(in_debt & (col("recency") == recency), col("round_no")))
        for recency in range(1, rules.strikes + 1)
    ]
    is_quota_audit = expr(
        "entry_kind = 'audit' AND round_no = closing_no"
        " AND quota_resource_no = resource_no AND building_id IS NULL"
    )
    return (
        prefilter_by_keys(recent_state["ledger"], due_quotas, RESOURCE_KEY)
        .join(recent_state["rounds"].filter("closes_period"), ROUND_KEY)
        .groupBy(*BALANCE_KEY, "closing_no")
        .agg(
            F.sum(when(in_period & is_countable_consumption(), col("consumed"))).alias(
                "consumed"
            ),
            array_compact(array(*debt_rounds)).alias("in_debt_at"),
            bool_or(is_quota_audit).alias("is_audited"),
        )
        .withColumnRenamed("closing_no", "round_no")
    )


def _build_checkpoint_entries(
    recent_state: State, closing_rounds: DataFrame, rules: Rules
) -> DataFrame:
    """Build checkpoint entries: one recording the debt per missed quota, and one per expulsion."""
    resources = recent_state["game_resources"]
    all_quotas = quotas.get_pbn_quotas(resources, rules).unionByName(
        quotas.get_basic_quotas(resources, rules)
    )
    due_quotas = materialize(
        calendar.checkpoints(closing_rounds, rules).join(all_quotas, GAME_KEY)
    )
    quota_status = quotas.compute_quota_status(
        recent_state,
        due_quotas,
        _aggregate_balance_history(recent_state, due_quotas, rules),
        rules,
    )

    new_debt_rounds = expr(
        "if(debt > 0 AND is_audited IS NOT TRUE, array(round_no), array())"
    )
    strike_count = size(array_union(coalesce("in_debt_at", array()), new_debt_rounds))
    is_in_default = expr("held AND quota != 'pbn'") & (strike_count >= rules.strikes)
    # Pick a single cause so a country that defaults on both food and energy is expelled only once.
    expulsion_cause = F.min(when(is_in_default, col("quota"))).over(
        Window.partitionBy(*COUNTRY_KEY)
    )
    entry_kinds = all_matching_codes(
        audit=expr("consumed < required"), expulsion=expr("quota = cause")
    )
    violations = quota_status.withColumn("cause", expulsion_cause).withColumn(
        "entry_kind", explode(entry_kinds)
    )
    is_audit = col("entry_kind") == "audit"
    entry_cols = {
        "quota_resource_no": when(is_audit, col("resource_no")),
        "resource_no": when(is_audit & col("held"), col("resource_no")),
        "consumed": when(is_audit, col("consumed")),
        "debt": when(is_audit, col("debt")),
    }
    return _entries(violations.withColumns(entry_cols))


def get_already_posted_entries(state: State, closing_rounds: DataFrame) -> DataFrame:
    """Return the keys of entries that an interrupted close already posted in the closing rounds."""
    return (
        read_round_entries(state, closing_rounds)
        .filter(col("entry_kind").isin(CLOSE_ENTRY_KINDS))
        .select(POSTING_KEY)
    )


def post_building_output(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Return the unposted building output entries for each open round. Amounts are uncapped."""
    closing_rounds = materialize(calendar.get_open_rounds(state["rounds"]))
    entries = build_output_entries(
        state, get_balances_to_close(state, closing_rounds, rules)
    )
    return unposted(entries, get_already_posted_entries(state, closing_rounds))


def grant_pbn(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Return the unposted PBN grant entries for each open round that is a checkpoint."""
    closing_rounds = materialize(calendar.get_open_rounds(state["rounds"]))
    entries = build_grant_entries(
        get_balances_to_close(state, closing_rounds, rules), rules
    )
    return unposted(entries, get_already_posted_entries(state, closing_rounds))


def _apply_credits(balances: DataFrame, entries: DataFrame) -> DataFrame:
    """Credit `balances` with the output entries in building order, then with the grant entries."""
    credits = entries.filter(col("entry_kind").isin("output", "grant"))
    return apply_building_lines(
        balances, credits.withColumnRenamed("produced", "delta"), credits
    )


def post_round_balances(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Return the stock after closing the open rounds, with the `credited` and `upkeep` amounts."""
    closing_rounds = materialize(calendar.get_open_rounds(state["rounds"]))
    balances = materialize(get_balances_to_close(state, closing_rounds, rules))
    due_entries = build_output_entries(state, balances).union(
        build_grant_entries(balances, rules)
    )
    posted = get_already_posted_entries(state, closing_rounds).withColumn(
        "building_id", when(col("entry_kind") == "output", col("building_id"))
    )
    new_entries = materialize(
        unposted(due_entries, posted, [*BALANCE_KEY, "entry_kind", "building_id"])
    )
    credited = materialize(
        _apply_credits(balances, new_entries).withColumnRenamed("moved", "credited")
    )
    return construction.debit_upkeep(credited, state["buildings"]).select(
        *BALANCE_KEY, "credited", (-col("moved")).alias("upkeep"), "qty"
    )


def _filter_recent_history(
    state: State, closing_rounds: DataFrame, rules: Rules
) -> State:
    """Filter the state to the rounds and ledger entries needed to close `closing_rounds`.

    Keeps each closing round and, if it is a checkpoint, its period and the latest checkpoints. The
    ledger is scanned once, pruned to the partitions of those rounds.
    """
    closing_lookup = closing_rounds.select(
        *GAME_KEY,
        col("round_no").alias("closing_no"),
        rules.at_checkpoint().alias("closes_period")
    )
    in_audit_scope = rules.at_checkpoint() | (
        rules.checkpoint_no() == col("closing_no")
    )
    recency_window = Window.partitionBy(*GAME_KEY, rules.at_checkpoint()).orderBy(
        desc("round_no")
    )
    rounds = materialize(
        state["rounds"]
        .join(closing_lookup, GAME_KEY)
        .filter(expr("round_no = closing_no") | (col("closes_period") & in_audit_scope))
        .withColumn("recency", row_number().over(recency_window))
        # A constant bound lets Spark drop a long game's older checkpoints before the shuffle.
        .filter(col("recency") <= max(rules.period, rules.strikes))
        .filter(~rules.at_checkpoint() | (col("recency") <= rules.strikes))
        .select(*ROUND_KEY, "round_no", "closing_no", "closes_period", "recency")
    )
    is_relevant = col("entry_kind").isin(CLOSE_ENTRY_KINDS) | expr(
        "consumed != 0 OR debt > 0"
    )
    entries = read_round_entries(state, rounds).filter(is_relevant)
    current_tables = {
        name: state[name] for name in ("countries", "game_resources", "stock")
    }
    return current_tables | {
        "rounds": rounds,
        "ledger": materialize(entries.select(_ENTRY_COLUMNS)),
    }


def audit_round(
    state: State,
    as_of: datetime,
    rules: Rules = STANDARD,
    games: DataFrame | None = None,
) -> Changes:
    """Close the open round of each game in `games` (default: all), regardless of country status.

    All stock rows are processed, but quotas and expulsions apply only to existing countries.
    Posts building output and, at checkpoints, PBN grants, quota debts and expulsions. Then charges
    upkeep, ends the round and advances the turn. The `posted_entries` report lists the new entries.
    """
    closing_rounds = materialize(calendar.get_open_rounds(state["rounds"], games))
    balances, recent_state, max_entry_id = run_concurrently(
        closing_rounds.sparkSession,
        [
            lambda: materialize(get_balances_to_close(state, closing_rounds, rules)),
            lambda: _filter_recent_history(state, closing_rounds, rules),
            lambda: highest_id(state, "ledger"),
        ],
    )
    entry_dfs = [
        build_output_entries(state, balances),
        build_grant_entries(balances, rules),
        _build_checkpoint_entries(recent_state, closing_rounds, rules),
    ]
    due_entries = materialize(
        mark_posted(
            reduce(DataFrame.union, entry_dfs),
            get_already_posted_entries(recent_state, closing_rounds),
        )
    )
    new_entries = due_entries.filter("NOT is_posted").drop("is_posted")
    # Include already posted expulsions: an interrupted close may not have removed the players.
    expulsions = due_entries.filter("entry_kind = 'expulsion'")

    closing_balances = construction.debit_upkeep(
        materialize(_apply_credits(balances, new_entries)), state["buildings"]
    )
    next_turn = nvl2("round_no", coalesce("current_turn", lit(0)) + 1, "current_turn")
    updated_games = (
        state["games"]
        .join(closing_rounds, GAME_KEY, "left")
        .withColumn("current_turn", next_turn)
    )
    return Changes(
        replace={
            "stock": upsert_balances(state["stock"], closing_balances),
            "countries": debt.clear_expelled_members(state["countries"], expulsions),
            "rounds": calendar.end_rounds(state["rounds"], closing_rounds, as_of),
            "games": updated_games.select(state["games"].columns),
        },
        append={"ledger": build_ledger_entries(new_entries, max_entry_id)},
        reports={"posted_entries": new_entries},
    )
