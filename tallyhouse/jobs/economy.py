"""Jobs that update the economy state of all games.

`state` is a table directory. `requests` and `moves` are directories containing the table of the
same name. `games` is a Parquet table of the `game_id` values to advance (default: all games).
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.operators.economy import (
    archive,
    audit,
    calendar,
    debt,
    orders,
    retention,
    settlement,
    stock,
)
from tallyhouse.operators.economy import moves as player_moves
from tallyhouse.operators.insights.overview import summarize_turn_progress, turn_summary
from tallyhouse.plans.scratch import materialize
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.sources.schemas import ARCHIVE_TABLE, GAME_KEY, State
from tallyhouse.sources.snapshots import Changes, Snapshot, publish_once


def build_infrastructure(
    spark: SparkSession, state: str, requests: str, output: str, rules: Rules = STANDARD
) -> Snapshot:
    """Apply construction orders in request order: debit their cost and add the buildings."""
    return _run_state_update(
        spark, orders.build_infrastructure, state, output, requests, rules=rules
    )


def settle_barters(
    spark: SparkSession,
    state: str,
    requests: str,
    output: str,
    as_of: datetime,
    rules: Rules = STANDARD,
) -> Snapshot:
    """Settle barters in request order: transfer the goods and record the trades."""
    return _run_state_update(
        spark, orders.settle_barters, state, output, requests, as_of=as_of, rules=rules
    )


def award_achievements(
    spark: SparkSession,
    state: str,
    requests: str,
    output: str,
    as_of: datetime,
    rules: Rules = STANDARD,
) -> Snapshot:
    """Award achievements in request order, once per country, and credit their rewards."""
    operator = orders.award_achievements
    return _run_state_update(
        spark, operator, state, output, requests, as_of=as_of, rules=rules
    )


def process_request_log(
    spark: SparkSession,
    state: str,
    requests: str,
    output: str,
    as_of: datetime,
    rules: Rules = STANDARD,
) -> Snapshot:
    """Apply construction, barter and award requests in order against shared stock balances."""
    operator = orders.process_request_log
    return _run_state_update(
        spark, operator, state, output, requests, as_of=as_of, rules=rules
    )


def upsert_stock(
    spark: SparkSession, state: str, output: str, rules: Rules = STANDARD
) -> Snapshot:
    """Upsert all trade legs into stock and write an `outcomes` report per balance."""

    def merge_trade_legs(tables: State, rules: Rules) -> Changes:
        merged_df = materialize(stock.upsert_stock(tables, rules))
        balances_df = merged_df.select(tables["stock"].columns)
        return Changes(replace={"stock": balances_df}, reports={"outcomes": merged_df})

    return _run_state_update(spark, merge_trade_legs, state, output, rules=rules)


def post_player_moves(
    spark: SparkSession, state: str, moves: str, output: str
) -> Snapshot:
    """Idempotently append player consumption and production to the ledger; flag overproduction."""
    return _run_state_update(
        spark, player_moves.post_player_moves, state, output, moves=moves
    )


def settle_round(
    spark: SparkSession,
    state: str,
    output: str,
    as_of: datetime,
    rules: Rules = STANDARD,
    games: str | None = None,
) -> Snapshot:
    """Close open rounds based on stock: production, upkeep, consumption, debt and elimination."""
    operator = settlement.settle_round
    return _run_state_update(
        spark, operator, state, output, as_of=as_of, rules=rules, games=games
    )


def audit_round(
    spark: SparkSession,
    state: str,
    output: str,
    as_of: datetime,
    rules: Rules = STANDARD,
    games: str | None = None,
) -> Snapshot:
    """Close open rounds based on the ledger: output, grants, quota debts and expulsions."""
    return _run_state_update(
        spark, audit.audit_round, state, output, as_of=as_of, rules=rules, games=games
    )


def open_round(
    spark: SparkSession,
    state: str,
    output: str,
    as_of: datetime,
    games: str | None = None,
) -> Snapshot:
    """Open the next round of each game and report production suspension warnings."""
    return _run_state_update(
        spark, calendar.open_round, state, output, as_of=as_of, games=games
    )


def expel_defaulters(
    spark: SparkSession, state: str, output: str, rules: Rules = STANDARD
) -> Snapshot:
    """Remove the players of countries that have been in food or energy debt for too long."""
    return _run_state_update(spark, debt.expel_defaulters, state, output, rules=rules)


def run_turn_cycle(
    spark: SparkSession,
    state: str,
    requests: str,
    output: str,
    as_of: datetime,
    close_from: str = "ledger",
    rules: Rules = STANDARD,
    games: str | None = None,
) -> Snapshot:
    """Run a full turn: apply requests, close from `ledger` or `stock`, and open the next round.

    Each stage is published to a subdirectory, so a restart resumes at the interrupted stage. The
    output directory itself is published last, with the `turn_summary` report. Requests do not
    depend on a round closing, so they are applied for all games regardless of the `games` filter.
    """
    close_job = _get_close_job(close_from)
    requests_output, close_output, open_output = (
        f"{output}/{stage}" for stage in ("1-requests", "2-close", "3-open")
    )
    applied = process_request_log(spark, state, requests, requests_output, as_of, rules)
    closed = close_job(spark, requests_output, close_output, as_of, rules, games)
    opened = open_round(spark, close_output, open_output, as_of, games)

    def summarize() -> Changes:
        reports = applied["outcomes"], closed["posted_entries"], opened["opened_rounds"]
        return Changes(reports={"turn_summary": turn_summary(*reports)})

    return publish_once(spark, output, {"job": "run_turn_cycle"}, summarize, opened)


def advance_ready_games(
    spark: SparkSession,
    state: str,
    output: str,
    as_of: datetime,
    close_from: str = "stock",
    rules: Rules = STANDARD,
    games: str | None = None,
) -> Snapshot:
    """Close the current round and open the next for games in which every player has moved.

    If `games` is given, those games advance instead, even with moves pending. Games without an open
    round never advance. Rows of all other games are left unchanged.

    Each stage is published to a subdirectory, so a restart never advances a game twice. The output
    directory itself is published last. Its `progress` report contains each game's `waiting_count`
    (for evaluated games only), an `advanced` flag and the new round. The `suspension_warnings`
    report is passed through from `open_round`.
    """
    close_job = _get_close_job(close_from)
    tables = Snapshot.open(spark, state)
    selection_output, close_output, open_output = (
        f"{output}/{stage}" for stage in ("1-choice", "2-close", "3-open")
    )

    def select_games() -> Changes:
        requested_df = None if games is None else spark.read.parquet(games)
        readiness_df = materialize(
            player_moves.compute_turn_readiness(tables, requested_df)
        )
        selected_df = (
            readiness_df.filter("waiting_count = 0") if games is None else readiness_df
        )
        return Changes(
            reports={"waiting": readiness_df, "due": selected_df.select(*GAME_KEY)}
        )

    run_params = {"job": "advance_ready_games", "state": state, "games": games}
    selection = publish_once(spark, selection_output, run_params, select_games)
    [selected_games_path] = selection.tables["due"].paths
    close_job(spark, state, close_output, as_of, rules, selected_games_path)
    opened = open_round(spark, close_output, open_output, as_of, selected_games_path)

    def summarize() -> Changes:
        progress_df = summarize_turn_progress(
            opened["games"], selection["waiting"], opened["opened_rounds"]
        )
        warnings_df = opened["suspension_warnings"]
        return Changes(
            reports={"progress": progress_df, "suspension_warnings": warnings_df}
        )

    return publish_once(spark, output, run_params, summarize, opened)


def archive_ledger_history(
    spark: SparkSession,
    state: str,
    output: str,
    archive: str | None = None,
    rules: Rules = STANDARD,
) -> Snapshot:
    """Move ledger entries that are not needed to close future rounds to `ledger_archive`.

    The archive remains part of the state, so full-history reports still include it and its ids are
    never reused. If the state does not include its existing archive, pass that path as `archive`.
    """
    tables = Snapshot.open(spark, state)
    with_archive = tables.with_table(ARCHIVE_TABLE, archive)
    if (
        ARCHIVE_TABLE in tables
        and with_archive.tables[ARCHIVE_TABLE] != tables.tables[ARCHIVE_TABLE]
    ):
        raise ValueError(
            f"{state} carries an archive of its own, which is not that of {archive}."
        )
    run_params = {
        "job": "archive_ledger_history",
        "state": state,
        "archive": archive,
        "rules": rules,
    }
    return publish_once(
        spark,
        output,
        run_params,
        lambda: retention.archive_ledger_history(with_archive, rules),
        with_archive,
    )


def purge_finished_games(spark: SparkSession, state: str, output: str) -> Snapshot:
    """Delete finished games and dependent rows, unless trades or building lines reference them."""
    return _run_state_update(spark, archive.purge_finished_games, state, output)


def purge_eliminated_countries(
    spark: SparkSession, state: str, output: str
) -> Snapshot:
    """Delete eliminated countries and dependent rows, unless they are still referenced."""
    return _run_state_update(spark, archive.purge_eliminated_countries, state, output)


def publish_state_snapshot(spark: SparkSession, state: str, output: str) -> Snapshot:
    """Export the economy as a self-contained snapshot of 14 flat tables."""
    run_params = {"job": "publish_state_snapshot", "state": state}
    return publish_once(
        spark,
        output,
        run_params,
        lambda: Changes(archive.flatten_tables(Snapshot.open(spark, state))),
    )


def compact_state(spark: SparkSession, state: str, output: str) -> Snapshot:
    """Compact the state into a self-contained snapshot with each table clustered by game.

    Reading a single game or chat then scans only a few files. The ledger is partitioned by round,
    so compacting an unpartitioned ledger also lets the turn jobs prune historical partitions.
    """

    def build_changes() -> Changes:
        tables = Snapshot.open(spark, state)
        table_names = [
            name for name, table in tables.tables.items() if not table.is_report
        ]
        ledger_tables = {
            name: tables[name]
            for name in table_names
            if name in ("ledger", ARCHIVE_TABLE)
        }
        return Changes(
            replace={name: archive.cluster_table(tables[name]) for name in table_names}
            | ledger_tables
        )

    return publish_once(
        spark, output, {"job": "compact_state", "state": state}, build_changes
    )


def _get_close_job(close_from: str) -> Callable[..., Snapshot]:
    close_jobs = {"ledger": audit_round, "stock": settle_round}
    if close_from not in close_jobs:
        raise ValueError(
            f"close_from must be one of {list(close_jobs)}, not {close_from!r}"
        )
    return close_jobs[close_from]


def _run_state_update(
    spark: SparkSession,
    operator: Callable[..., Changes],
    state: str,
    output: str,
    requests: str | None = None,
    moves: str | None = None,
    games: str | None = None,
    **arguments,
) -> Snapshot:
    """Apply `operator` to the state and publish the resulting snapshot."""
    tables = Snapshot.open(spark, state)
    run_params = {"job": operator.__name__, "state": state, **arguments}
    for name, path in (("requests", requests), ("moves", moves)):
        if path is not None:
            run_params[name], arguments[name] = path, Snapshot.open(spark, path)[name]
    if games is not None:
        run_params["games"], arguments["games"] = games, spark.read.parquet(games)
    return publish_once(
        spark, output, run_params, lambda: operator(tables, **arguments), tables
    )
