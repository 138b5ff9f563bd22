"""Test physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse import Snapshot
from tallyhouse.operators.chat import histories
from tallyhouse.operators.economy import audit, stock
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.queries import AS_OF, chat, economy, insights, loads
from tallyhouse.sources.schemas import BALANCE_KEY


@pytest.fixture
def plan_of(settings, capsys):
    settings("spark.sql.maxMetadataStringLength", 2000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_public_history_pushes_down_filters_and_prunes_columns(spark, sample, plan_of):
    plan = plan_of(
        histories.public_history(Snapshot.open(spark, sample)["messages"], "G")
    )
    assert "EqualTo(chat_id,G)" in plan and "EqualTo(visibility,publico)" in plan
    read_schema = re.search("ReadSchema: (.*)", plan)[1]
    assert (
        "content:struct<text:string>" in read_schema and "moderation" not in read_schema
    )


@pytest.mark.usefixtures("fine_slices")
@pytest.mark.parametrize(
    "query",
    [
        chat.chat_directory,
        chat.messages_while_muted,
        economy.audit_pbn_quota,
        economy.cap_storage,
        economy.carry_debt,
        economy.charge_initial_costs,
        insights.proposal_fulfilment,
        insights.round_activity,
        loads.check_unique_keys,
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, sample, plan_of, query
):
    plan = plan_of(query(spark, sample))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow|InPandas", plan
    )


def test_dump_is_scanned_and_parsed_once(spark, sample, plan_of):
    plan = plan_of(loads.check_not_null(spark, sample))
    assert plan.count("FileScan") == plan.count("from_json") == 1


@pytest.mark.parametrize("query", [chat.top_sender, economy.barter_legs])
def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan_of, query):
    assert re.search("WindowGroupLimit.*Partial", plan_of(query(spark, sample)))


def test_skew_safe_join_splits_skewed_partition(spark, settings, plan_of):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 32)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) key", "id"
    )
    joined_df = skew_safe_join(
        facts_df, facts_df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.usefixtures("fine_slices")
def test_cap_storage_on_hot_key_reuses_exchange_and_scans_ledger_once(
    spark, sample, plan_of
):
    tables = Snapshot.open(spark, sample)
    skewed_keys = {key: expr(f"if(debt = 0, '1', {key})") for key in BALANCE_KEY}
    skewed_df = tables["ledger"].withColumns(skewed_keys)
    capped_df = stock.cap_storage(skewed_df, tables["stock"], tables["game_resources"])
    capped_df.collect()
    final_plan = plan_of(capped_df).partition("== Initial Plan ==")[0]
    assert (
        "ReusedExchange" in final_plan
        and len(re.findall("FileScan.*ledger", final_plan)) == 1
    )


def test_audit_round_scans_required_ledger_rounds_once(
    spark, sample, plan_of, monkeypatch
):
    dfs, materialize = [], audit.materialize
    monkeypatch.setattr(
        audit, "materialize", lambda df: dfs.append(df) or materialize(df)
    )
    changes = audit.audit_round(Snapshot.open(spark, sample), AS_OF)
    dfs += [
        *changes.replace.values(),
        *changes.append.values(),
        *changes.reports.values(),
    ]
    combined_plans = "".join(plan_of(df.select("*")) for df in dfs)
    [ledger_scan] = re.findall("FileScan.*/ledger.parquet.*", combined_plans)
    assert re.search(r"round_id#\d+L >= Subquery", ledger_scan)


def test_reading_tables_does_not_modify_session_config(spark, sample, settings):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    settings(config_key, "true")
    spark.conf.unset(config_key)
    Snapshot.open(spark, sample)["stock"].count()
    assert spark.conf.get(config_key) == "false"
