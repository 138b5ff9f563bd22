"""Per-period consumption quotas for each country, and the debt incurred for shortfalls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, upper, when

from tallyhouse.functions.columns import all_matching_codes, whole
from tallyhouse.operators.economy import calendar
from tallyhouse.operators.economy.ledger import sum_consumption_by_period
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.sources.history import read_full_ledger
from tallyhouse.sources.schemas import (
    BALANCE_KEY,
    COUNTRY_KEY,
    GAME_KEY,
    RESOURCE_KEY,
    ROUND_KEY,
    State,
)

_QUOTA_KEY = ["game_id", "round_no", "country_id"]
_VIOLATION_COLUMNS = ["resource_no", "held", "consumed", "debt"]


def classify_basic_resources(resources: DataFrame) -> DataFrame:
    """Identify each game's `food` and `energy` as the lowest-numbered consumer good matching by name."""
    name = upper("name")
    quota = explode(
        all_matching_codes(food=name.contains("ALI"), energy=name.contains("ENERG"))
    )
    candidates = resources.filter("kind = 'consumo'").select(
        *RESOURCE_KEY, quota.alias("quota")
    )
    return candidates.groupBy(*GAME_KEY, "quota").agg(
        F.min("resource_no").alias("resource_no")
    )


def get_basic_quotas(resources: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the `required` amounts of food and energy for each game that has those resources."""
    required = when(col("quota") == "food", rules.food_quota).otherwise(
        rules.energy_quota
    )
    return classify_basic_resources(resources).withColumn("required", required)


def get_pbn_quotas(resources: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the `required` amount of each PBN resource."""
    return resources.filter("kind = 'pbn'").select(
        *GAME_KEY,
        col("kind").alias("quota"),
        "resource_no",
        lit(rules.pbn_quota).alias("required")
    )


def find_missed_quotas(
    state: State, checkpoints: DataFrame, quotas: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return the quotas each country missed at the given checkpoints, with the resulting `debt`."""
    periods = checkpoints.select(*GAME_KEY, col("round_no").alias("checkpoint_no"))
    period_rounds = (
        state["rounds"]
        .withColumn("checkpoint_no", rules.checkpoint_no())
        .join(periods, [*GAME_KEY, "checkpoint_no"], "left_semi")
    )
    consumption = sum_consumption_by_period(
        read_full_ledger(state).filter("consumed != 0"), period_rounds, rules
    )
    consumption = consumption.select(
        *BALANCE_KEY, col("checkpoint_no").alias("round_no"), "consumed"
    )
    quota_status = compute_quota_status(
        state, checkpoints.join(quotas, GAME_KEY), consumption, rules
    )
    return quota_status.filter("consumed < required")


def compute_quota_status(
    state: State, due_quotas: DataFrame, consumption: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compare each country's consumption with `due_quotas` and compute the `debt` for any shortfall.

    Every quota applies to every country in its game. A country with no stock row for the resource
    is treated as having consumed nothing. `consumption` holds the `consumed` amount per balance
    and `round_no`; its other columns are passed through.
    """
    holdings = state["stock"].select(*BALANCE_KEY, lit(True).alias("held"))
    return (
        skew_safe_join(
            state["countries"].select(*COUNTRY_KEY), due_quotas, GAME_KEY, "inner"
        )
        .join(consumption, [*BALANCE_KEY, "round_no"], "left")
        .join(holdings, BALANCE_KEY, "left")
        .withColumn("consumed", coalesce(when(col("held"), col("consumed")), lit(0)))
        .withColumn(
            "debt", whole(expr("greatest(required - consumed, 0)") * rules.surcharge)
        )
        .fillna(False, ["held"])
    )


def audit_pbn_quota(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Return the PBN quotas missed at any checkpoint, flagging whether each debt was `posted`."""
    checkpoints = calendar.checkpoints(state["rounds"], rules)
    missed = find_missed_quotas(
        state, checkpoints, get_pbn_quotas(state["game_resources"], rules), rules
    )
    audit_entries = (
        read_full_ledger(state)
        .filter("entry_kind = 'audit'")
        .selectExpr(
            *ROUND_KEY,
            "country_id",
            "quota_resource_no AS resource_no",
            "true AS posted"
        )
        .distinct()
    )
    return (
        missed.join(audit_entries, [*BALANCE_KEY, "round_id"], "left")
        .fillna(False, ["posted"])
        .select(*_QUOTA_KEY, *_VIOLATION_COLUMNS, "posted")
    )


def audit_basic_quota(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Return the food and energy quotas missed at any checkpoint."""
    checkpoints = calendar.checkpoints(state["rounds"], rules)
    missed = find_missed_quotas(
        state, checkpoints, get_basic_quotas(state["game_resources"], rules), rules
    )
    return missed.select(*_QUOTA_KEY, "quota", *_VIOLATION_COLUMNS)
