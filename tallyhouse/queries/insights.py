"""Queries for cross-table reports, trade analytics and machine learning models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import debt_risk, proposal_value, report_risk, segments
from tallyhouse.operators.insights import network, overview, trade
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.sources.history import read_full_ledger
from tallyhouse.sources.snapshots import Snapshot

TRAINING_CUTOFF = datetime(2025, 4, 15, tzinfo=UTC)
"""Models are trained on data before this timestamp and score the data after it."""


def country_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's totals and rank within its game."""
    return overview.rank_countries(Snapshot.open(spark, folder))


def round_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize messages, trades, production and debt per round."""
    return overview.summarize_round_activity(Snapshot.open(spark, folder))


def approx_ledger_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of consumption, production and debt per resource type."""
    tables = Snapshot.open(spark, folder)
    return overview.approx_ledger_quantiles(
        read_full_ledger(tables), tables["game_resources"]
    )


def trade_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quantities sent and received per country and resource."""
    return trade.compute_trade_balance(Snapshot.open(spark, folder)["trades"])


def reconcile_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each trade's sent and received quantities and report any discrepancies."""
    return trade.reconcile_trades(Snapshot.open(spark, folder)["trades"])


def barter_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exchange rate for each resource pair in each game."""
    return trade.compute_exchange_rates(Snapshot.open(spark, folder)["trades"])


def proposal_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Match each private trade proposal to the barter that fulfilled it within the time limit."""
    return trade.match_proposals_to_barters(Snapshot.open(spark, folder))


def trade_blocs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's trade bloc: its connected component in the trade graph."""
    tables = Snapshot.open(spark, folder)
    return network.trade_blocs(tables["countries"], tables["trades"])


def supply_route_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Find each country's nearest producer of each resource in the trade graph."""
    return network.supply_route_hops(Snapshot.open(spark, folder))


def report_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and predict the probability that each post-cutoff message is reported."""
    messages = Snapshot.open(spark, folder)["messages"]
    model_path = new_scratch_path(spark, "report_risk")
    report_risk.train(messages, TRAINING_CUTOFF, model_path)
    return report_risk.score(messages, TRAINING_CUTOFF, model_path)


def debt_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and predict each country's probability of debt per post-cutoff checkpoint round."""
    examples = debt_risk.build_examples(Snapshot.open(spark, folder))
    model_path = new_scratch_path(spark, "debt_risk")
    debt_risk.train(examples, TRAINING_CUTOFF, model_path)
    return debt_risk.score(examples, TRAINING_CUTOFF, model_path)


def proposal_value_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and predict the value of each item in post-cutoff trade proposals."""
    messages = Snapshot.open(spark, folder)["messages"]
    model_path = new_scratch_path(spark, "proposal_value")
    proposal_value.train(messages, TRAINING_CUTOFF, model_path)
    return proposal_value.score(messages, TRAINING_CUTOFF, model_path)


def player_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Build each player's chat profile and assign the player to one of five segments."""
    return segments.player_segments(Snapshot.open(spark, folder)["messages"])
