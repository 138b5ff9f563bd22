"""Queries for request processing, stock, round settlement, debt and data retention."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import economy as jobs
from tallyhouse.operators.economy import (
    achievements,
    archive,
    audit,
    barter,
    calendar,
    construction,
    debt,
    ledger,
    moves,
    quotas,
    retention,
    settlement,
    stock,
)
from tallyhouse.operators.insights.overview import compute_game_totals
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.queries import AS_OF
from tallyhouse.sources.history import read_full_ledger
from tallyhouse.sources.schemas import (
    BALANCE_KEY,
    COUNTRY_KEY,
    GAME_KEY,
    conform_to_schema,
)
from tallyhouse.sources.snapshots import Changes, Snapshot, publish_once


def build_infrastructure(spark: SparkSession, folder: str) -> DataFrame:
    """Apply construction orders in request order and return the outcome of each."""
    output_path = new_scratch_path(spark, "build_infrastructure")
    return jobs.build_infrastructure(spark, folder, folder, output_path)["outcomes"]


def settle_barters(spark: SparkSession, folder: str) -> DataFrame:
    """Settle barters in request order and return the outcome of each."""
    output_path = new_scratch_path(spark, "settle_barters")
    return jobs.settle_barters(spark, folder, folder, output_path, AS_OF)["outcomes"]


def award_achievements(spark: SparkSession, folder: str) -> DataFrame:
    """Apply achievement awards in request order and return the outcome of each."""
    output_path = new_scratch_path(spark, "award_achievements")
    return jobs.award_achievements(spark, folder, folder, output_path, AS_OF)[
        "outcomes"
    ]


def process_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply requests of all types to the same stock in request order and return their outcomes."""
    output_path = new_scratch_path(spark, "process_request_log")
    return jobs.process_request_log(spark, folder, folder, output_path, AS_OF)[
        "outcomes"
    ]


def post_pending_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Post the pending moves in the `moves` table and return the outcome of each."""
    output_path = new_scratch_path(spark, "post_pending_moves")
    return jobs.post_player_moves(spark, folder, folder, output_path)["outcomes"]


def post_player_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the ledger's player moves on top of its other entries and return their outcomes."""
    tables = Snapshot.open(spark, folder)
    staging_path = new_scratch_path(spark, "unposted")
    move_entries = (
        tables["ledger"]
        .filter(moves.is_move())
        .withColumnRenamed("entry_id", "move_id")
    )
    other_entries = tables["ledger"].filter(~moves.is_move())
    staged_tables = {
        "ledger": other_entries,
        "moves": conform_to_schema(move_entries, "moves"),
    }
    publish_once(
        spark, staging_path, {}, lambda: Changes(replace=staged_tables), tables
    )
    output_path = new_scratch_path(spark, "post_player_moves")
    return jobs.post_player_moves(spark, staging_path, staging_path, output_path)[
        "outcomes"
    ]


def advance_ready_games(spark: SparkSession, folder: str) -> DataFrame:
    """Advance games in which all players have moved and return every game's progress and totals.

    Advancing a game runs the stock-based round close and opens the next round.
    """
    snapshot = jobs.advance_ready_games(
        spark, folder, new_scratch_path(spark, "advance_ready_games"), AS_OF
    )
    return snapshot["progress"].join(compute_game_totals(snapshot), GAME_KEY)


def run_turn_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Process requests, close the round and open the next one, returning a summary per game."""
    output_path = new_scratch_path(spark, "run_turn_cycle")
    return jobs.run_turn_cycle(spark, folder, folder, output_path, AS_OF)[
        "turn_summary"
    ]


def settle_round(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stock-based close of the open rounds and return the active countries' balances."""
    output_path = new_scratch_path(spark, "settle_round")
    return jobs.settle_round(spark, folder, output_path, AS_OF)["settled_balances"]


def audit_round(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ledger-based close of the open rounds and return the posted entries."""
    output_path = new_scratch_path(spark, "audit_round")
    return jobs.audit_round(spark, folder, output_path, AS_OF)["posted_entries"]


def open_round(spark: SparkSession, folder: str) -> DataFrame:
    """Open each game's next round and return it with its suspension warning count."""
    output_path = new_scratch_path(spark, "open_round")
    return jobs.open_round(spark, folder, output_path, AS_OF)["opened_rounds"]


def upsert_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all trade legs into the stock table and return the resulting rows."""
    output_path = new_scratch_path(spark, "upsert_stock")
    return jobs.upsert_stock(spark, folder, output_path)["outcomes"]


def expel_defaulters(spark: SparkSession, folder: str) -> DataFrame:
    """Expel players for food or energy debt and return the affected countries."""
    output_path = new_scratch_path(spark, "expel_defaulters")
    return jobs.expel_defaulters(spark, folder, output_path)["expulsions"]


def purge_finished_games(spark: SparkSession, folder: str) -> DataFrame:
    """Purge finished games and report the blockers or deleted rows for each."""
    output_path = new_scratch_path(spark, "purge_finished_games")
    return jobs.purge_finished_games(spark, folder, output_path)["purged"]


def purge_eliminated_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Purge eliminated countries and report the blockers or deleted rows for each."""
    output_path = new_scratch_path(spark, "purge_eliminated_countries")
    return jobs.purge_eliminated_countries(spark, folder, output_path)["purged"]


def archive_ledger_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ledger entries that no future round close needs, then read back per-round totals."""
    output_path = new_scratch_path(spark, "archive_ledger_history")
    return retention.aggregate_by_round(
        jobs.archive_ledger_history(spark, folder, output_path)
    )


def publish_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a flat export and return its control totals per table and game."""
    output_path = new_scratch_path(spark, "publish_state_snapshot")
    return archive.compute_control_totals(
        jobs.publish_state_snapshot(spark, folder, output_path)
    )


def building_cost_template(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost line items for each building type in each game."""
    tables = Snapshot.open(spark, folder)
    return construction.building_cost_template(
        tables["buildings"], tables["game_resources"]
    )


def build_affordability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each construction order's required resources, available stock and shortfall."""
    tables = Snapshot.open(spark, folder)
    return construction.build_affordability(tables["requests"], tables)


def admit_unique_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each construction order against the limit of one building per country and type."""
    tables = Snapshot.open(spark, folder)
    return construction.admit_unique_buildings(tables["requests"], tables["buildings"])


def charge_initial_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Debit one-time costs in building order and return each line item as debited or rejected."""
    return construction.charge_initial_costs(Snapshot.open(spark, folder))


def charge_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Return each building's upkeep for one round and whether it stays active."""
    tables = Snapshot.open(spark, folder)
    return construction.charge_upkeep(
        tables["buildings"], tables["stock"], tables["game_resources"]
    )


def validate_barters(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each barter against current stock and return its first failed check."""
    tables = Snapshot.open(spark, folder)
    return barter.validate_barters(tables["requests"], tables)


def barter_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four legs of each complete barter."""
    return barter.barter_legs(Snapshot.open(spark, folder)["requests"])


def admit_cargo(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each trade leg based on its transport capacity."""
    tables = Snapshot.open(spark, folder)
    return barter.admit_cargo(tables["trades"], tables["asset_types"])


def validate_achievements(spark: SparkSession, folder: str) -> DataFrame:
    """Check each award request for an unknown country or a blank reward."""
    tables = Snapshot.open(spark, folder)
    return achievements.validate_achievements(tables["requests"], tables["countries"])


def parse_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each requested reward into its items."""
    return achievements.parse_rewards(Snapshot.open(spark, folder)["requests"])


def resolve_country_player(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's unique player, or the reason it could not be resolved."""
    return achievements.resolve_country_player(
        Snapshot.open(spark, folder)["countries"]
    )


def player_medals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's medals across all games."""
    return achievements.player_medals(Snapshot.open(spark, folder)["countries"])


def flag_overproduction(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ledger entries, suspending and annotating those over the production limit."""
    tables = Snapshot.open(spark, folder)
    flagged_entries = ledger.flag_overproduction(
        read_full_ledger(tables), tables["stock"], tables["game_resources"]
    )
    return flagged_entries.select(
        "entry_id", "produced", "over_limit", "suspended", "note"
    )


def production_while_suspended(spark: SparkSession, folder: str) -> DataFrame:
    """Return each balance's production in rounds for which it was suspended."""
    return ledger.find_production_while_suspended(Snapshot.open(spark, folder))


def cap_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balance after each ledger movement and the amount lost to the storage cap."""
    tables = Snapshot.open(spark, folder)
    return stock.cap_storage(
        read_full_ledger(tables), tables["stock"], tables["game_resources"]
    )


def double_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ledger entries posted by a round close."""
    return ledger.find_duplicate_postings(
        read_full_ledger(Snapshot.open(spark, folder))
    )


def window_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Sum consumption per balance and ten-round period."""
    tables = Snapshot.open(spark, folder)
    return ledger.sum_consumption_by_period(read_full_ledger(tables), tables["rounds"])


def ledger_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each balance's per-round statement with running totals."""
    tables = Snapshot.open(spark, folder)
    return ledger.ledger_statement(read_full_ledger(tables), tables["rounds"])


def _get_closing_countries(tables: Snapshot) -> DataFrame:
    return settlement.get_closing_countries(
        tables["countries"], calendar.get_open_rounds(tables["rounds"])
    )


def base_production(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each balance after base production in the stock-based round close."""
    tables = Snapshot.open(spark, folder)
    balances = settlement.build_opening_balances(tables, _get_closing_countries(tables))
    return settlement.apply_base_production(balances).select(*BALANCE_KEY, "qty")


def active_building_output(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each balance after upkeep and building `output` in the stock-based round close."""
    tables = Snapshot.open(spark, folder)
    balances = settlement.run_production_steps(tables, _get_closing_countries(tables))
    return balances.selectExpr(*BALANCE_KEY, "moved AS output", "qty")


def city_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Preview city consumption and shortfalls in the stock-based round close."""
    tables = Snapshot.open(spark, folder)
    balances = settlement.run_production_steps(tables, _get_closing_countries(tables))
    return settlement.apply_city_consumption(balances).selectExpr(
        *BALANCE_KEY, "inline(charges)", "qty"
    )


def pbn_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each PBN balance's charge and resulting quantity in the stock-based round close."""
    tables = Snapshot.open(spark, folder)
    balances = settlement.run_production_steps(tables, _get_closing_countries(tables))
    return settlement.apply_pbn_cycle(balances).selectExpr(
        *BALANCE_KEY, "inline(charges)", "qty"
    )


def eliminate_by_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each closing country's debt counter and status in the stock-based round close."""
    tables = Snapshot.open(spark, folder)
    closing_countries = _get_closing_countries(tables)
    balances = settlement.run_production_steps(tables, closing_countries)
    charged_balances = settlement.apply_pbn_cycle(
        settlement.apply_city_consumption(balances)
    )
    statuses = settlement.eliminate_by_counter(
        settlement.debt_counter(closing_countries, charged_balances)
    )
    return statuses.select(*COUNTRY_KEY, "debt_counter", "status")


def post_building_output(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unposted building output for each open round."""
    return audit.post_building_output(Snapshot.open(spark, folder))


def grant_pbn(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unposted PBN grants for each open checkpoint round."""
    return audit.grant_pbn(Snapshot.open(spark, folder))


def post_round_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock after the ledger-based close of the open rounds."""
    return audit.post_round_balances(Snapshot.open(spark, folder))


def classify_basic_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resources classified as food or energy in each game."""
    return quotas.classify_basic_resources(
        Snapshot.open(spark, folder)["game_resources"]
    )


def audit_pbn_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Return each PBN quota missed at a checkpoint round and whether its debt was posted."""
    return quotas.audit_pbn_quota(Snapshot.open(spark, folder))


def audit_basic_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Return each food or energy quota missed at a checkpoint round."""
    return quotas.audit_basic_quota(Snapshot.open(spark, folder))


def carry_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each balance's compounding debt from its history of checkpoint charges."""
    return debt.carry_debt(Snapshot.open(spark, folder))


def replay_debt_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each country's debt counter at every past checkpoint round, up to its elimination."""
    return debt.replay_debt_counters(Snapshot.open(spark, folder))


def debt_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Return each balance's current streak of consecutive checkpoint rounds in debt."""
    return debt.debt_streak(Snapshot.open(spark, folder))


def suspended_last_round(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balances whose production was suspended in each game's last round."""
    return calendar.suspended_last_round(Snapshot.open(spark, folder))
