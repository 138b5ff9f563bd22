"""Quota monitor task memory scales with the number of totals, not of ledger entries."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.skew import repartition_by_keys
from tallyhouse.rules import STANDARD
from tallyhouse.sources.snapshots import Snapshot
from tallyhouse.streaming import counters
from tests.support import get_operator_row_counts, create_state, values


@pytest.fixture(autouse=True)
def plans_of_large_tables(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_aggregates_each_key_in_one_task_without_sorting_by_round(spark):
    rounds = [
        dict(game_id="G", round_id=round_no, round_no=round_no)
        for round_no in range(1, 11)
    ]
    amounts = dict(resource_no=1, consumed=3, produced=8)
    state = create_state(
        spark,
        rounds=rounds,
        game_resources=[
            dict(game_id="G", resource_no=1, kind="pbn", production_limit=7)
        ],
        ledger=[
            row | amounts | dict(country_id=country_id)
            for row in rounds
            for country_id in range(50)
        ],
    )
    changes = counters._update_monitor(
        Snapshot(spark, {}), state["ledger"], state, STANDARD
    )
    totals_df = changes.partitions[counters.QUOTA_MONITOR.name].rows

    assert {
        count for _, count in get_operator_row_counts(totals_df, "HashAggregate")
    } == {50}
    assert not [
        sort
        for sort, _ in get_operator_row_counts(totals_df, "Sort", "sortTime")
        if "round_id" in sort
    ]
    assert (
        values(totals_df, "consumed", "quota_left", "overproduction_count")
        == [(30, 1970, 10)] * 50
    )


def test_hot_key_is_aggregated_across_multiple_tasks(spark, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id DIV 40000 AS key", "id"
    )
    totals_df = (
        repartition_by_keys(skewed_df, ["key"])
        .groupBy("key")
        .agg(F.sum("id").alias("total"))
    )

    assert (
        max(count for _, count in get_operator_row_counts(totals_df, "HashAggregate"))
        == 8
    )
    assert values(totals_df, "key", "total") == [(0, sum(range(40_000)))]
