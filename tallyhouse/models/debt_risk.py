"""Predict which countries will be in debt at their next checkpoint.

There is one example per country and completed checkpoint, starting with the second checkpoint.
Features use only ledger entries from earlier rounds: how often the country was in debt and how
much of its quotas it has consumed.
"""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    log1p,
    pmod,
    when,
)

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.models.classifier import fit_and_save, predict_risk
from tallyhouse.operators.economy.calendar import Timeline
from tallyhouse.operators.economy.debt import get_checkpoint_debt_status
from tallyhouse.operators.economy.ledger import is_countable_consumption
from tallyhouse.plans.scratch import materialize
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.sources.history import read_full_ledger
from tallyhouse.sources.schemas import COUNTRY_KEY, RESOURCE_KEY, ROUND_KEY, State

_FEATURE_COLUMNS = [
    "last_debt",
    "debt_share",
    "pbn_consumed",
    "goods_consumed",
    "moves",
]


def build_examples(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Build all examples with their features, `label` and checkpoint end time."""

    def log_consumption_ratio(kind: str, quota: int) -> Column:
        is_counted = (
            is_countable_consumption() & ~rules.at_checkpoint() & (col("kind") == kind)
        )
        return log1p(greatest(F.sum(when(is_counted, col("consumed"))), lit(0)) / quota)

    # To avoid label leakage, each round feeds the features of the next checkpoint, never its own.
    round_no = col("round_no")
    next_checkpoint = round_no - pmod(round_no, lit(rules.period)) + rules.period
    period_features_df = (
        read_full_ledger(state)
        .join(
            state["rounds"]
            .select(*ROUND_KEY, "round_no", next_checkpoint.alias("informs"))
            .dropna(),
            ROUND_KEY,
        )
        .join(
            state["game_resources"].select(*RESOURCE_KEY, "kind"), RESOURCE_KEY, "left"
        )
        .groupBy(*COUNTRY_KEY, "informs")
        .agg(
            bool_or(rules.at_checkpoint() & (col("debt") > 0))
            .cast("int")
            .alias("last_debt"),
            log_consumption_ratio("pbn", rules.pbn_quota).alias("pbn_consumed"),
            log_consumption_ratio("consumo", rules.food_quota).alias("goods_consumed"),
            log1p(count_if(~rules.at_checkpoint())).alias("moves"),
        )
        .withColumnRenamed("informs", "round_no")
    )
    history_df = get_checkpoint_debt_status(state, rules).join(
        period_features_df, [*COUNTRY_KEY, "round_no"], "full"
    )
    return materialize(
        Timeline(state["rounds"])
        .forwards(history_df, COUNTRY_KEY)
        .with_running(debts=(F.sum, "last_debt"))
        .rows()
        .filter(isnotnull("in_debt") & (col("round_no") >= 2 * rules.period))
        .withColumn("debt_share", col("debts") / (col("round_no") / rules.period - 1))
        .select(
            *COUNTRY_KEY,
            "round_no",
            "ended_at",
            col("in_debt").alias("label"),
            *_FEATURE_COLUMNS
        )
        .fillna(0, _FEATURE_COLUMNS)
    )


def train(examples: DataFrame, cutoff: datetime, model_dir: str) -> None:
    """Train on the examples whose checkpoint ended before `cutoff`."""
    fit_and_save(
        examples.filter(col("ended_at") < timestamp_literal(cutoff)),
        examples.sparkSession.range(1).select(
            *(lit(0.0).alias(name) for name in _FEATURE_COLUMNS)
        ),
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
        model_dir,
        regParam=0.01,
        maxIter=15,
    )


def score(examples: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Return predicted `risk` and actual `in_debt` for checkpoints ending at or after `cutoff`."""
    scored_df = predict_risk(
        examples.filter(col("ended_at") >= timestamp_literal(cutoff)), model_dir
    )
    return scored_df.select(
        *COUNTRY_KEY, "round_no", col("label").alias("in_debt"), "risk"
    )
