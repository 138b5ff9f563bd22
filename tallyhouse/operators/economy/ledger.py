"""Ledger posting and aggregation by round and period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    nvl2,
    struct,
    when,
)

from tallyhouse.operators.economy.calendar import Timeline
from tallyhouse.plans.ordering import assign_ids
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.sources.history import read_full_ledger
from tallyhouse.sources.schemas import (
    BALANCE_KEY,
    RESOURCE_KEY,
    ROUND_KEY,
    State,
    conform_to_schema,
)

AMOUNT_COLUMNS = ["consumed", "produced", "debt"]
CLOSE_ENTRY_KINDS = ["output", "grant", "audit", "charge", "expulsion"]
POSTING_KEY = [
    *ROUND_KEY,
    "country_id",
    "entry_kind",
    "resource_no",
    "building_id",
    "quota_resource_no",
]
"""Idempotency key that a round close uses to detect entries it has already posted."""

# Player-facing note appended to entries that exceed the production limit.
OVERPRODUCTION_NOTE = " Sobreproduccion: se suspende produccion para la proxima ronda."


def is_countable_consumption() -> Column:
    """Return whether `consumed` counts towards totals. Audit entries only restate earlier amounts."""
    return ~col("entry_kind").eqNullSafe("audit")


def unposted(
    entries: DataFrame, ledger: DataFrame, join_key: Sequence[str] = POSTING_KEY
) -> DataFrame:
    """Return the entries not yet in the ledger, using a null-safe anti join on `join_key`."""
    posted_keys = ledger.select(struct(*join_key).alias("posted")).distinct()
    return entries.join(posted_keys, struct(*join_key) == col("posted"), "left_anti")


def mark_posted(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add an `is_posted` flag that is false for exactly the entries that `unposted` returns."""
    posted_keys = ledger.select(struct(*POSTING_KEY).alias("posted")).distinct()
    joined = entries.join(posted_keys, struct(*POSTING_KEY) == col("posted"), "left")
    return joined.select(*entries.columns, isnotnull("posted").alias("is_posted"))


def build_ledger_entries(entries: DataFrame, last_id: int) -> DataFrame:
    """Convert `entries` to ledger rows with ids after `last_id`. Missing amounts default to 0."""
    conformed = conform_to_schema(entries, "ledger").fillna(0, AMOUNT_COLUMNS)
    return assign_ids(conformed, last_id, "entry_id", [*POSTING_KEY, *AMOUNT_COLUMNS])


def find_duplicate_postings(ledger: DataFrame) -> DataFrame:
    """Find round-close entries posted more than once, with the excess amounts the duplicates add.

    Entries with a null game, round or country cannot be identified as duplicates and are excluded.
    """

    def excess_amount(col_name: str) -> Column:
        return (F.sum(col_name) - min_by(col_name, "entry_id")).alias(
            f"excess_{col_name}"
        )

    return (
        ledger.filter(col("entry_kind").isin(CLOSE_ENTRY_KINDS))
        .dropna(subset=[*ROUND_KEY, "country_id"])
        .groupBy(*POSTING_KEY)
        .agg(
            F.min("entry_id").alias("first_entry_id"),
            count("*").alias("entry_count"),
            *map(excess_amount, AMOUNT_COLUMNS),
        )
        .filter("entry_count > 1")
    )


def flag_overproduction(
    ledger: DataFrame, stock: DataFrame, resources: DataFrame
) -> DataFrame:
    """Suspend and annotate entries that exceed the production limit, without capping the amount.

    Only listed resources with a stock row are checked. Adds the `over_limit` column.
    """
    limits = stock.join(resources, RESOURCE_KEY).select(
        *BALANCE_KEY, "production_limit"
    )
    has_production = col("produced") > 0
    is_over_limit = coalesce(col("produced") > col("production_limit"), lit(False))
    is_suspended = is_over_limit | coalesce("suspended", lit(False))
    note_with_warning = concat_ws("", "note", lit(OVERPRODUCTION_NOTE))
    checked_entries = (
        ledger.filter(has_production)
        .join(limits, BALANCE_KEY, "left")
        .withColumns(
            {
                "over_limit": is_over_limit,
                "suspended": nvl2("production_limit", is_suspended, "suspended"),
                "note": when(is_over_limit, note_with_warning).otherwise(col("note")),
            }
        )
    )
    # Entries with no production need no limit, so they skip the join and its shuffle.
    non_production_entries = ledger.filter(~has_production).withColumn(
        "over_limit", lit(False)
    )
    return non_production_entries.unionByName(checked_entries.drop("production_limit"))


def _select_round_numbers(rounds: DataFrame) -> DataFrame:
    return rounds.filter(isnotnull("round_no")).select(*ROUND_KEY, "round_no")


def find_production_while_suspended(state: State) -> DataFrame:
    """Return each balance's production in rounds for which the previous round suspended it.

    An entry suspends production in round `round_no + 1` if it is flagged, or should have been
    flagged for overproduction. `cause_entry_id` is the first such entry. `flagged` is true if any
    of them was stored with the flag set, meaning that the players were warned.
    """
    entries = (
        read_full_ledger(state)
        .dropna(subset=BALANCE_KEY)
        .filter("produced > 0 OR suspended")
    )
    checked_entries = flag_overproduction(
        entries.selectExpr("*", "suspended IS TRUE AS flagged"),
        state["stock"],
        state["game_resources"],
    )
    by_round = checked_entries.groupBy(*BALANCE_KEY, "round_id").agg(
        expr("count_if(produced > 0) AS entry_count"),
        expr("sum(greatest(produced, 0)) AS produced"),
        expr("min(if(suspended, entry_id, NULL)) AS cause_entry_id"),
        bool_or("flagged").alias("flagged"),
    )
    # Emit production under its own round and suspension causes under the next to avoid a self-join.
    value_cols = ["entry_count", "produced", "cause_entry_id", "flagged"]
    stack_sql = f"""stack(2,
        round_no, entry_count, produced, NULL, NULL,
        round_no + 1, NULL, NULL, cause_entry_id, flagged) AS (round_no, {", ".join(value_cols)})"""
    return (
        by_round.join(_select_round_numbers(state["rounds"]), ROUND_KEY)
        .selectExpr(*BALANCE_KEY, stack_sql)
        .groupBy(*BALANCE_KEY, "round_no")
        .agg(*(F.max(col_name).alias(col_name) for col_name in value_cols))
        .filter("entry_count > 0 AND cause_entry_id IS NOT NULL")
    )


def sum_consumption_by_period(
    ledger: DataFrame, rounds: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Sum consumption by balance and period, identifying each period by its closing `checkpoint_no`.

    Periods do not overlap, so the round number determines the period and no range join is needed.
    """
    return (
        ledger.filter(is_countable_consumption())
        .dropna(subset=BALANCE_KEY)
        .join(_select_round_numbers(rounds), ROUND_KEY)
        .groupBy(*BALANCE_KEY, rules.checkpoint_no().alias("checkpoint_no"))
        .agg(F.sum("consumed").alias("consumed"), count("*").alias("entry_count"))
    )


def ledger_statement(ledger: DataFrame, rounds: DataFrame) -> DataFrame:
    """Sum entries by balance and round, with running totals of net production and debt."""
    by_round = (
        ledger.dropna(subset=BALANCE_KEY)
        .groupBy(*BALANCE_KEY, "round_id")
        .agg(
            F.sum(when(is_countable_consumption(), col("consumed")).otherwise(0)).alias(
                "consumed"
            ),
            F.sum("produced").alias("produced"),
            F.sum("debt").alias("debt"),
        )
        .join(_select_round_numbers(rounds), ROUND_KEY)
    )
    return (
        Timeline(rounds)
        .forwards(
            by_round.select(*BALANCE_KEY, "round_no", *AMOUNT_COLUMNS), BALANCE_KEY
        )
        .with_running(
            running_net=(F.sum, col("produced") - col("consumed")),
            running_debt=(F.sum, "debt"),
        )
        .rows()
    )
