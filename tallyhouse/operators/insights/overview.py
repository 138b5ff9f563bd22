"""Summary metrics for countries, rounds and resources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    percentile_approx,
)

from tallyhouse.functions.columns import size_or_zero
from tallyhouse.plans.ordering import with_row_number, aggregate_as_of
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.history import read_full_ledger
from tallyhouse.sources.schemas import (
    COUNTRY_KEY,
    GAME_KEY,
    RESOURCE_KEY,
    ROUND_KEY,
    State,
)


def rank_countries(state: State) -> DataFrame:
    """Return each country's totals and `standing`, ranked by active status, medals, then stock."""
    party = explode(array_distinct(array("origin_id", "destination_id")))
    metrics = {
        "stock_total": (state["stock"], F.sum("qty")),
        "building_count": (state["buildings"], count("*")),
        "trade_count": (
            state["trades"].select(*GAME_KEY, party.alias("country_id")),
            count("*"),
        ),
        "debt_total": (read_full_ledger(state).filter("debt != 0"), F.sum("debt")),
    }
    medals = size_or_zero("achievements.achievement_no").alias("medals")
    summary = state["countries"].select(*COUNTRY_KEY, "status", medals)
    for name, (df, agg_expr) in metrics.items():
        summary = summary.join(
            df.groupBy(*COUNTRY_KEY).agg(agg_expr.alias(name)), COUNTRY_KEY, "left"
        )
    sort_keys = [
        col("status") != "ACTIVO",
        -col("medals"),
        -col("stock_total"),
        "country_id",
    ]
    return with_row_number(
        materialize(summary.fillna(0, list(metrics))), GAME_KEY, sort_keys, "standing"
    )


def compute_game_totals(state: State) -> DataFrame:
    """Return each game's turn and totals for stock, ledger entries, debt and eliminated countries.

    Totals default to 0 for games with no matching rows.
    """
    stock_totals = (
        state["stock"].groupBy(*GAME_KEY).agg(F.sum("qty").alias("stock_total"))
    )
    entries = read_full_ledger(state).groupBy(*GAME_KEY)
    ledger_totals = entries.agg(
        count("*").alias("entry_count"), F.sum("debt").alias("debt_total")
    )
    eliminated = state["countries"].filter("status = 'ELIMINADO'").groupBy(*GAME_KEY)
    return (
        state["games"]
        .select(*GAME_KEY, "current_turn")
        .join(stock_totals, GAME_KEY, "left")
        .join(ledger_totals, GAME_KEY, "left")
        .join(eliminated.agg(count("*").alias("eliminated_count")), GAME_KEY, "left")
        .fillna(0, ["stock_total", "entry_count", "debt_total", "eliminated_count"])
    )


def summarize_round_activity(state: State) -> DataFrame:
    """Return each round's message, sender and trade counts, with its total production and debt.

    An as-of join assigns each event to the most recently started round, unless it had already ended.
    """
    rounds = state["rounds"]
    messages = state["messages"].selectExpr(
        "chat_id", "ts", "hash(message_id)", "sender", "false"
    )
    trades = state["trades"].selectExpr(
        "game_id", "traded_at", "trade_id", "NULL", "true"
    )
    round_starts = rounds.filter(isnotnull("started_at")).selectExpr(
        "game_id",
        "started_at AS ts",
        "struct(started_at, round_id, ended_at) AS started",
    )
    events = messages.union(trades).toDF(
        "game_id", "ts", "event_id", "sender", "is_trade"
    )
    events = events.dropna(subset=["game_id", "ts"])
    event_counts = (
        aggregate_as_of(
            events, round_starts, GAME_KEY, "ts", "event_id", latest=(F.max, "started")
        )
        .filter(
            "latest IS NOT NULL AND (latest.ended_at IS NULL OR ts < latest.ended_at)"
        )
        .groupBy("game_id", "latest.round_id")
        .agg(
            count_if(~col("is_trade")).alias("message_count"),
            count_distinct("sender").alias("sender_count"),
            count_if("is_trade").alias("trade_count"),
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("produced", "debt"))
    ledger_totals = read_full_ledger(state).groupBy(*ROUND_KEY).agg(*sum_exprs)
    return (
        rounds.select(*ROUND_KEY, "round_no")
        .join(event_counts, ROUND_KEY, "left")
        .join(ledger_totals, ROUND_KEY, "left")
        .fillna(0, ["message_count", "sender_count", "trade_count", "produced", "debt"])
    )


def turn_summary(
    outcomes: DataFrame, entries: DataFrame, opened_rounds: DataFrame
) -> DataFrame:
    """Summarize a turn per game: request counts, closing ledger entries and the newly opened round."""
    request_counts = outcomes.groupBy(*GAME_KEY).agg(
        count_if(isnull("reject_code")).alias("accepted_requests"),
        count("reject_code").alias("rejected_requests"),
        count("building_id").alias("new_buildings"),
        count("trade_id").alias("new_trades"),
    )
    ledger_totals = entries.groupBy(*GAME_KEY).agg(
        count("*").alias("posted_entries"), F.sum("debt").alias("new_debt")
    )
    return (
        opened_rounds.selectExpr(
            *GAME_KEY, "round_no AS opened_round_no", "suspended_count"
        )
        .join(request_counts, GAME_KEY, "left")
        .join(ledger_totals, GAME_KEY, "left")
        .fillna(0)
    )


def summarize_turn_progress(
    games: DataFrame, waiting_counts: DataFrame, opened_rounds: DataFrame
) -> DataFrame:
    """Return how many countries each game was waiting for, and the round it advanced to, if any."""
    return (
        games.join(waiting_counts, GAME_KEY, "left")
        .join(opened_rounds, GAME_KEY, "left")
        .selectExpr(
            *GAME_KEY,
            "waiting_count",
            "round_id IS NOT NULL AS advanced",
            "round_id AS new_round_id",
            "round_no AS new_round_no",
        )
    )


def approx_ledger_quantiles(
    ledger: DataFrame, resources: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of positive ledger amounts per resource kind, for tuning limits and quotas."""
    resource_kinds = resources.filter(isnotnull("kind")).selectExpr(
        *RESOURCE_KEY, "kind AS resource_kind"
    )
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], round(1 / relative_error))
    return (
        ledger.join(resource_kinds, RESOURCE_KEY)
        .unpivot("resource_kind", ["consumed", "produced", "debt"], "measure", "value")
        .filter("value > 0")
        .groupBy("resource_kind", "measure")
        .agg(
            count("*").alias("value_count"),
            F.max("value").alias("max_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        )
    )
