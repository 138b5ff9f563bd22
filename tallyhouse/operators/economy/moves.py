"""Post player consumption and production to the ledger, and compute turn readiness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, isnull, lit

from tallyhouse.functions.columns import first_matching_code, size_or_zero
from tallyhouse.operators.economy import calendar
from tallyhouse.operators.economy.intake import exclude_logged_rows
from tallyhouse.operators.economy.ledger import AMOUNT_COLUMNS, flag_overproduction
from tallyhouse.plans.ordering import assign_ids
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.history import read_round_entries, highest_id
from tallyhouse.sources.schemas import (
    BALANCE_KEY,
    COUNTRY_KEY,
    GAME_KEY,
    ROUND_KEY,
    State,
    conform_to_schema,
)
from tallyhouse.sources.snapshots import Changes


def is_move() -> Column:
    """Return whether a ledger entry is a player move. A null `entry_kind` counts as a move."""
    return coalesce("entry_kind", lit("play")) == "play"


def post_player_moves(state: State, moves: DataFrame) -> Changes:
    """Append each move to the ledger as a `play` entry, flagging any overproduction.

    A move is rejected with NO_STOCK_ROW if its balance does not exist, or else with UNKNOWN_ROUND
    if its round does not. Foreign keys containing a null are not checked. Ended rounds and negative
    corrections are allowed. New entries are ordered by `move_id` and keep their values, with
    missing amounts defaulting to 0. They count towards quotas but do not change stock.

    Rows with the same `move_id` are exact duplicates. The `move_log` table records every outcome,
    so a move redelivered in a later run is not posted twice. The `outcomes` report has the result
    and new entry of each move in this run, and `rejected_moves` has the full rejected rows.
    """

    def is_orphaned(foreign_key: list[str], match_col: str) -> Column:
        return expr(
            " AND ".join(f"{col_name} IS NOT NULL" for col_name in foreign_key)
        ) & isnull(match_col)

    new_moves = exclude_logged_rows(
        conform_to_schema(moves, "moves"), state, "move_log", "move_id"
    ).distinct()
    reject_code = first_matching_code(
        NO_STOCK_ROW=is_orphaned(BALANCE_KEY, "held"),
        UNKNOWN_ROUND=is_orphaned(ROUND_KEY, "known"),
    )
    validated_moves = materialize(
        new_moves.join(
            state["rounds"].selectExpr(*ROUND_KEY, "true AS known"), ROUND_KEY, "left"
        )
        .join(
            state["stock"].selectExpr(*BALANCE_KEY, "true AS held"), BALANCE_KEY, "left"
        )
        .select(*new_moves.columns, reject_code.alias("reject_code"))
    )
    accepted_moves = validated_moves.filter(isnull("reject_code"))
    new_entries = (
        assign_ids(accepted_moves, highest_id(state, "ledger"), "entry_id", ["move_id"])
        .selectExpr("*", "0L AS debt", "'play' AS entry_kind")
        .fillna(0, AMOUNT_COLUMNS)
    )
    checked_entries = materialize(
        flag_overproduction(new_entries, state["stock"], state["game_resources"])
    )
    rejected_moves = validated_moves.filter(isnotnull("reject_code"))
    outcome_cols = ["move_id", "reject_code"]
    posted_moves = checked_entries.select(
        *outcome_cols, "entry_id", "consumed", "produced", "suspended", "note"
    )
    outcomes = posted_moves.unionByName(
        rejected_moves.select(outcome_cols), allowMissingColumns=True
    )
    return Changes(
        append={
            "ledger": conform_to_schema(checked_entries, "ledger"),
            "move_log": outcomes.select(*outcome_cols, "entry_id"),
        },
        reports={"outcomes": outcomes, "rejected_moves": rejected_moves},
    )


def compute_turn_readiness(state: State, games: DataFrame | None = None) -> DataFrame:
    """Return the `waiting_count` for each of `games` (default: all) that has an open round.

    This is the number of active countries that have players but have not yet moved in that round.
    """
    games = calendar.filter_by_games(state["games"], games)
    open_rounds = materialize(calendar.get_open_rounds(state["rounds"], games))
    countries_with_moves = (
        read_round_entries(state, open_rounds)
        .filter(is_move())
        .select(*COUNTRY_KEY)
        .distinct()
    )
    waiting_counts = (
        calendar.filter_by_games(state["countries"], open_rounds)
        .filter((col("status") == "ACTIVO") & (size_or_zero("members") > 0))
        .join(countries_with_moves, COUNTRY_KEY, "left_anti")
        .groupBy(*GAME_KEY)
        .agg(count("*").alias("waiting_count"))
    )
    return (
        open_rounds.select(*GAME_KEY).join(waiting_counts, GAME_KEY, "left").fillna(0)
    )
