"""Round lifecycle: look up open rounds and checkpoints, end rounds and open new ones."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, max_by

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.plans.ordering import OrderedGroups, assign_ids
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import GroupSizes
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.session import run_concurrently
from tallyhouse.sources.history import read_round_entries, highest_id
from tallyhouse.sources.schemas import (
    BALANCE_KEY,
    GAME_KEY,
    ROUND_KEY,
    State,
    conform_to_schema,
)
from tallyhouse.sources.snapshots import Changes


def get_latest_rounds(rounds: DataFrame) -> DataFrame:
    """Return the highest-numbered round of each game."""
    return (
        rounds.filter(isnotnull("round_no"))
        .groupBy(*GAME_KEY)
        .agg(
            max_by("round_id", "round_no").alias("round_id"),
            F.max("round_no").alias("round_no"),
            max_by("ended_at", "round_no").alias("ended_at"),
        )
    )


def filter_by_games(df: DataFrame, games: DataFrame | None) -> DataFrame:
    """Return the rows whose `game_id` is in `games`, or all rows if `games` is None."""
    return (
        df if games is None else df.join(games.select(*GAME_KEY), GAME_KEY, "left_semi")
    )


def get_open_rounds(rounds: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Return the highest-numbered round of each game, unless that round has ended."""
    return (
        get_latest_rounds(filter_by_games(rounds, games))
        .filter(isnull("ended_at"))
        .drop("ended_at")
    )


def checkpoints(rounds: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the key and number of each checkpoint round."""
    return rounds.filter(rules.at_checkpoint()).select(*ROUND_KEY, "round_no")


def get_played_checkpoints(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Return the checkpoints up to and including each game's current turn."""
    current_turns = state["games"].select(*GAME_KEY, "current_turn")
    with_current_turn = checkpoints(state["rounds"], rules).join(
        current_turns, GAME_KEY
    )
    return with_current_turn.filter("round_no <= current_turn").drop("current_turn")


class Timeline:
    """Orders grouped rows by round. Each group must have at most one row per round of its game.

    Group size is then bounded by the game's round count, however many entries were aggregated.
    The rounds table alone shows whether any group needs splitting, which avoids scanning the rows.
    """

    def __init__(self, rounds: DataFrame):
        self._all_fit = GroupSizes.measure(rounds, GAME_KEY).all_fit

    def forwards(self, df: DataFrame, keys: Sequence[str]) -> OrderedGroups:
        """Group `df` by `keys`, ordered by ascending `round_no`."""
        return self._ordered(df, keys, col("round_no"))

    def backwards(self, df: DataFrame, keys: Sequence[str]) -> OrderedGroups:
        """Group `df` by `keys`, ordered by descending `round_no`."""
        return self._ordered(df, keys, -col("round_no"))

    def _ordered(
        self, df: DataFrame, keys: Sequence[str], order: Column
    ) -> OrderedGroups:
        if self._all_fit:
            return OrderedGroups.uncut(df, keys, [order])
        return OrderedGroups.of(materialize(df), keys, [order])


def end_rounds(
    rounds: DataFrame, rounds_to_end: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the rounds table with `ended_at` set to `as_of` for `rounds_to_end`."""
    end_times = rounds_to_end.select(
        *ROUND_KEY, timestamp_literal(as_of).alias("closed_at")
    )
    joined = rounds.join(end_times, ROUND_KEY, "left")
    return joined.withColumn("ended_at", coalesce("closed_at", "ended_at")).select(
        rounds.columns
    )


def suspended_last_round(state: State, games: DataFrame | None = None) -> DataFrame:
    """Return the balances flagged as suspended in the last round (highest id) of each of `games`."""
    last_rounds = (
        filter_by_games(state["rounds"], games)
        .groupBy(*GAME_KEY)
        .agg(F.max("round_id").alias("round_id"))
    )
    suspended_entries = read_round_entries(state, materialize(last_rounds)).filter(
        "suspended"
    )
    return suspended_entries.groupBy(*BALANCE_KEY, "round_id").agg(
        count("*").alias("entry_count")
    )


def open_round(
    state: State, as_of: datetime, games: DataFrame | None = None
) -> Changes:
    """Open the next round of `games` (default: all), even if the previous round has not ended.

    Round numbers increment per game, and ids increment globally. Reports `opened_rounds` and
    `suspension_warnings`, which lists the production suspended in the previous round.
    """
    rounds = filter_by_games(state["rounds"], games)
    games = filter_by_games(state["games"].select(*GAME_KEY), games)
    previous_rounds = rounds.groupBy(*GAME_KEY).agg(
        F.max("round_no").alias("last_no"), F.max("round_id").alias("previous_round_id")
    )
    warnings, new_round_ids = run_concurrently(
        games.sparkSession,
        [
            lambda: materialize(suspended_last_round(state, games)),
            lambda: assign_ids(
                games, highest_id(state, "rounds"), "round_id", GAME_KEY
            ),
        ],
    )
    opened_rounds = materialize(
        new_round_ids.join(previous_rounds, GAME_KEY, "left")
        .join(warnings.groupBy(*GAME_KEY).count(), GAME_KEY, "left")
        .select(
            *ROUND_KEY,
            (coalesce("last_no", lit(0)) + 1).alias("round_no"),
            timestamp_literal(as_of).alias("started_at"),
            "previous_round_id",
            coalesce("count", lit(0)).alias("suspended_count"),
        )
    )
    return Changes(
        append={"rounds": conform_to_schema(opened_rounds, "rounds")},
        reports={"opened_rounds": opened_rounds, "suspension_warnings": warnings},
    )
