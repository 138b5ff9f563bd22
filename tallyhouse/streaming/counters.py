"""Running totals that are upserted into a table as their rows arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    min_by,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import utc_date
from tallyhouse.operators.chat.directory import message_stat_aggregates
from tallyhouse.operators.chat.fields import only
from tallyhouse.operators.economy.ledger import is_countable_consumption
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import repartition_by_keys
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.sources.round_ranges import DEFAULT_WIDTH, RANGE_COLUMN, round_range
from tallyhouse.sources.schemas import (
    BALANCE_KEY,
    GAME_KEY,
    RESOURCE_KEY,
    ROUND_KEY,
    State,
)
from tallyhouse.sources.snapshots import Changes, Snapshot
from tallyhouse.streaming.live_tables import LiveTable, partition_by_week
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start

CHAT_COUNTERS = LiveTable("chat_counters", partition_by_week("day"), ["chat_id", "day"])
QUOTA_MONITOR = LiveTable(
    "quota_monitor", RANGE_COLUMN, [*BALANCE_KEY, "checkpoint_no"]
)


def start_chat_counters(
    spark: SparkSession,
    source: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Count each chat's messages, likes and reports per UTC day.

    By default there is no watermark, so Spark retains one small state row per chat and day. With
    `max_lateness`, such as "30 days", older days are evicted and their late messages are dropped.
    """
    messages = only(read_stream(spark, source, "messages", pace), chat_id=None, ts=None)
    if max_lateness:
        messages = messages.withWatermark("ts", max_lateness)
    window_counts = messages.groupBy("chat_id", window("ts", "1 day")).agg(
        *message_stat_aggregates()
    )
    daily_counts = window_counts.withColumn(
        "window", utc_date("window.start")
    ).withColumnRenamed("window", "day")
    return start(daily_counts, output, CHAT_COUNTERS.upsert, pace, mode="update")


def start_quota_monitor(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = STANDARD,
) -> StreamingQuery:
    """Track remaining PBN quota and overproduction per balance and period from the ledger stream.

    Rounds and resources are read from the snapshot at `state`. Entries may arrive for any past
    round. Totals are stored in the output table rather than the state store, because Spark does not
    optimize skewed joins in stateful streams. The table is partitioned by the `round_range` of each
    period's first round, so a batch touches only the current periods and those of its late entries.
    """
    entries = read_stream(spark, source, "ledger", pace)
    countable_entries = entries.filter(
        is_countable_consumption() & isnotnull("country_id")
    )
    process_batch = partial(
        _update_monitor, state=Snapshot.open(spark, state), rules=rules
    )
    return start(
        countable_entries.select(*BALANCE_KEY, "round_id", "consumed", "produced"),
        output,
        process_batch,
        pace,
    )


def _update_monitor(
    tables: Snapshot, entries: DataFrame, state: State, rules: Rules
) -> Changes:
    period_window = Window.partitionBy(*GAME_KEY, rules.checkpoint_no())
    first_range = (
        min_by(round_range(DEFAULT_WIDTH), "round_id")
        .over(period_window)
        .alias(RANGE_COLUMN)
    )
    numbered_rounds = state["rounds"].filter(isnotnull("round_no"))
    periods = numbered_rounds.select(
        *ROUND_KEY, rules.checkpoint_no().alias("checkpoint_no"), first_range
    )
    exceeds_limit = col("produced") > greatest("production_limit", lit(0))
    key = [*QUOTA_MONITOR.key, RANGE_COLUMN]

    def aggregate_totals(
        df: DataFrame, has_quota: Column, overproduction: Column
    ) -> DataFrame:
        quota_left = greatest(rules.pbn_quota - F.sum("consumed"), lit(0))
        return df.groupBy(*key).agg(
            F.sum("consumed").alias("consumed"),
            when(bool_or(has_quota), quota_left).alias("quota_left"),
            overproduction.alias("overproduction_count"),
        )

    # Each round has many entries, so build a hash table on the rounds to avoid sorting the entries.
    enriched = (
        entries.join(periods.hint("shuffle_hash"), ROUND_KEY)
        .join(state["game_resources"], RESOURCE_KEY)
        .select(
            *key,
            "consumed",
            expr("kind = 'pbn' AS has_quota"),
            exceeds_limit.alias("is_over")
        )
    )
    updates = aggregate_totals(
        repartition_by_keys(enriched, key), col("has_quota"), count_if("is_over")
    )
    if QUOTA_MONITOR.name in tables:
        updates = materialize(updates)
        combined = updates.unionByName(QUOTA_MONITOR.read(tables, updates.select(*key)))
        updates = aggregate_totals(
            combined, isnotnull("quota_left"), F.sum("overproduction_count")
        )
    return QUOTA_MONITOR.upsert(tables, updates)
