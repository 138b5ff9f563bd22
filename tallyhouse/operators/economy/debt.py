"""Debt compounding, debt streaks and expulsion of defaulting countries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.columns import size_or_zero, whole
from tallyhouse.operators.economy import calendar
from tallyhouse.operators.economy.ledger import build_ledger_entries, unposted
from tallyhouse.operators.economy.quotas import classify_basic_resources
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.sources.history import highest_id, read_full_ledger
from tallyhouse.sources.schemas import (
    BALANCE_KEY,
    COUNTRY_KEY,
    GAME_KEY,
    RESOURCE_KEY,
    ROUND_KEY,
    State,
)
from tallyhouse.sources.snapshots import Changes


def carry_debt(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Recompute each balance's compounding debt from its checkpoint charges.

    Debt is the shortfall plus the previous checkpoint's surcharged debt, rounded. A checkpoint
    with no shortfall resets it: shortfalls of 3, 3, 3, 0, 3 give debts of 3, 8, 15, 0, 3.
    """
    kind = col("kind")
    amount_due = when(kind == "pbn", rules.pbn_quota).when(
        kind == "consumo", col("city_blocks")
    )
    shortfall = greatest(amount_due - col("consumed"), lit(0))
    charges = (
        read_full_ledger(state)
        .filter("entry_kind = 'charge'")
        .groupBy(*BALANCE_KEY, "round_id")
        .agg(min_by("consumed", "entry_id").alias("consumed"))
        .join(calendar.checkpoints(state["rounds"], rules), ROUND_KEY)
        .join(state["game_resources"].select(*RESOURCE_KEY, "kind"), RESOURCE_KEY)
        .join(state["countries"].select(*COUNTRY_KEY, "city_blocks"), COUNTRY_KEY)
        .filter(amount_due.isNotNull())
        .select(*BALANCE_KEY, "round_no", shortfall.alias("shortfall"))
    )

    continues_streak = (
        (col("shortfall") > 0)
        & (col("previous.shortfall") > 0)
        & (col("previous.round_no") == col("round_no") - rules.period)
    )
    streaks = (
        calendar.Timeline(state["rounds"])
        .forwards(charges, BALANCE_KEY)
        .with_preceding(previous=(F.max, struct("round_no", "shortfall")))
        .with_running(
            spell=(F.max, when(~continues_streak.eqNullSafe(True), col("round_no")))
        )
        .rows()
    )

    # `spell` identifies a streak of shortfalls at consecutive checkpoints. Per-step rounding has no
    # closed form, so each debt is folded from the start of its streak. Streaks are short: at 50%
    # growth per step, a debt overflows bigint after about a hundred steps.
    streak_window = Window.partitionBy(*BALANCE_KEY, "spell").orderBy("round_no")
    debt = aggregate(
        "shortfalls",
        lit(0).cast("bigint"),
        lambda acc, x: whole(x + acc * rules.surcharge),
    )
    return streaks.withColumn(
        "shortfalls", collect_list("shortfall").over(streak_window)
    ).select(*BALANCE_KEY, "round_no", "shortfall", debt.alias("debt"))


def get_checkpoint_debt_status(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Return an `in_debt` flag for every country at each ended checkpoint of its game."""
    ended_checkpoints = state["rounds"].filter(
        rules.at_checkpoint() & isnotnull("ended_at")
    )
    debt_entries = read_full_ledger(state).filter("debt > 0")
    debt_flags = debt_entries.selectExpr(*COUNTRY_KEY, "round_id", "true AS in_debt")
    return (
        state["countries"]
        .select(*COUNTRY_KEY)
        .join(ended_checkpoints.select(*ROUND_KEY, "round_no", "ended_at"), GAME_KEY)
        .join(debt_flags.distinct(), [*COUNTRY_KEY, "round_id"], "left")
        .fillna(False, ["in_debt"])
    )


def replay_debt_counters(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Rebuild each country's debt counter over past checkpoints, up to its elimination."""
    debt_counter = col("place") - col("last_clean")
    is_eliminated = debt_counter >= rules.strikes
    return (
        calendar.Timeline(state["rounds"])
        .forwards(get_checkpoint_debt_status(state, rules), COUNTRY_KEY)
        .with_position("place")
        .with_running(last_clean=(F.max, expr("if(in_debt, 0, place)")))
        .with_preceding(is_out=(F.max, is_eliminated))
        .rows()
        .filter("is_out IS NOT TRUE")
        .withColumns({"debt_counter": debt_counter, "eliminated": is_eliminated})
        .select(*COUNTRY_KEY, "round_no", "in_debt", "debt_counter", "eliminated")
    )


def get_current_debt_streaks(ledger: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the `streak` of each balance that is in debt at its game's latest checkpoint."""
    timeline = calendar.Timeline(checkpoints)
    debt_checkpoints = (
        ledger.filter("debt > 0")
        .dropna(subset=BALANCE_KEY)
        .select(*BALANCE_KEY, "round_id")
        .distinct()
        .join(
            timeline.backwards(checkpoints, GAME_KEY).with_position("recency").rows(),
            ROUND_KEY,
        )
    )
    # The streak continues as long as the n-th latest debt falls on the n-th latest checkpoint.
    ranked_debts = (
        timeline.backwards(debt_checkpoints, BALANCE_KEY)
        .with_position("nth_debt")
        .rows()
    )
    consecutive_debts = ranked_debts.filter("nth_debt = recency")
    return consecutive_debts.groupBy(*BALANCE_KEY).agg(
        count("*").alias("streak"),
        F.max("round_no").alias("round_no"),
        max_by("round_id", "round_no").alias("round_id"),
    )


def debt_streak(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Count each balance's consecutive checkpoints in debt, ending at the latest one played."""
    played_checkpoints = calendar.get_played_checkpoints(state, rules)
    latest_checkpoints = played_checkpoints.groupBy(*GAME_KEY).agg(
        F.max("round_no").alias("latest_checkpoint")
    )
    return (
        skew_safe_join(
            state["stock"].select(*BALANCE_KEY), latest_checkpoints, GAME_KEY
        )
        .join(
            get_current_debt_streaks(read_full_ledger(state), played_checkpoints),
            BALANCE_KEY,
            "left",
        )
        .select(
            *BALANCE_KEY,
            coalesce("streak", lit(0)).alias("streak"),
            "latest_checkpoint",
        )
    )


def find_defaulters(
    state: State, ledger: DataFrame, checkpoints: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return the countries whose food or energy debt streak has reached `rules.strikes`.

    Only resources with a stock row can have a streak, and PBN debt is ignored.
    """

    def max_streak(quota: str) -> Column:
        return F.max(when(col("quota") == quota, col("streak")).otherwise(0))

    return (
        get_current_debt_streaks(ledger, checkpoints)
        .join(state["stock"], BALANCE_KEY, "left_semi")
        .join(classify_basic_resources(state["game_resources"]), RESOURCE_KEY)
        .groupBy(*COUNTRY_KEY, "round_id", "round_no")
        .agg(
            max_streak("food").alias("food_streak"),
            max_streak("energy").alias("energy_streak"),
        )
        .filter(greatest("food_streak", "energy_streak") >= rules.strikes)
        .join(
            state["countries"].select(
                *COUNTRY_KEY, col("members.alias").alias("aliases")
            ),
            COUNTRY_KEY,
        )
    )


def clear_expelled_members(countries: DataFrame, expelled: DataFrame) -> DataFrame:
    """Return the countries table with `members` emptied for the `expelled` countries."""
    flagged = countries.join(
        expelled.selectExpr(*COUNTRY_KEY, "true AS expelled"), COUNTRY_KEY, "left"
    )
    members = when(col("expelled"), array()).otherwise(col("members"))
    return flagged.withColumn("members", members).select(countries.columns)


def expel_defaulters(state: State, rules: Rules = STANDARD) -> Changes:
    """Remove the players of defaulting countries and post each expulsion to the ledger once.

    The `expulsions` report lists the countries, their streaks and the removed players.
    """
    ledger = read_full_ledger(state)
    defaulters = materialize(
        find_defaulters(
            state, ledger, calendar.get_played_checkpoints(state, rules), rules
        )
    )
    new_entries = unposted(
        defaulters.withColumn("entry_kind", lit("expulsion")),
        ledger.filter("entry_kind = 'expulsion'"),
        [*COUNTRY_KEY, "round_id"],
    )
    report = defaulters.select(
        *COUNTRY_KEY,
        "round_no",
        "food_streak",
        "energy_streak",
        size_or_zero("aliases").alias("removed_count"),
        array_join(array_sort("aliases"), ",").alias("removed_aliases"),
    )
    return Changes(
        replace={"countries": clear_expelled_members(state["countries"], defaulters)},
        append={
            "ledger": build_ledger_entries(
                materialize(new_entries), highest_id(state, "ledger")
            )
        },
        reports={"expulsions": report},
    )
