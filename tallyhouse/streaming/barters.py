"""Streaming settlement of barters in `seq` order, regardless of arrival order.

A journal records each barter with the balances before it was applied. When a barter arrives out of
order, the later barters of its game are rolled back using the journal and replayed after it. A
barter that arrives in order causes no rollback.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    min_by,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.economy.barter import plan_barters
from tallyhouse.operators.economy.stock import get_closing_balances, post_requests
from tallyhouse.plans.posting import movements
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.sources.schemas import BALANCE_KEY, COUNTRY_KEY, GAME_KEY, State
from tallyhouse.sources.snapshots import Changes, Snapshot
from tallyhouse.streaming.live_tables import LiveTable, partition_by_hash, by_range
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start

STOCK = LiveTable("stock", partition_by_hash(*COUNTRY_KEY), BALANCE_KEY)
REJECTED = LiveTable("rejected_requests", by_range("seq"), ["seq"])
JOURNAL = LiveTable("journal", by_range("seq"), ["seq"])


def start_barter_settlement(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = STANDARD,
) -> StreamingQuery:
    """Maintain stock balances and their `barter_count`, starting from the snapshot at `state`."""
    requests = read_stream(spark, source, "requests", pace).filter("kind = 'barter'")
    process_batch = partial(
        _settle_batch, opening=Snapshot.open(spark, state), rules=rules
    )
    return start(requests, output, process_batch, pace)


def _settle_batch(
    tables: Snapshot, requests: DataFrame, opening: State, rules: Rules
) -> Changes:
    if JOURNAL.name in tables:
        new_requests = skew_safe_join(
            requests, JOURNAL.read(tables, requests.select("seq")), ["seq"], "anti"
        )
        planned, stock = _roll_back_for_replay(
            materialize(plan_barters(new_requests, opening)), tables
        )
    else:
        planned = plan_barters(requests, opening)
        stock = opening["stock"].selectExpr(
            "*", "0L AS barter_count", "true AS changed"
        )

    state = {
        "stock": stock.select(*BALANCE_KEY, "qty"),
        "game_resources": opening["game_resources"],
    }
    posted = materialize(post_requests(materialize(planned), state, GAME_KEY, rules))
    closing_balances = get_closing_balances(posted).withColumnRenamed("qty", "new_qty")
    balances = (
        stock.join(closing_balances, BALANCE_KEY, "full")
        .filter("changed OR movements > 0")
        .fillna(0, ["barter_count", "movements"])
        .select(
            *BALANCE_KEY,
            coalesce("new_qty", "qty").alias("qty"),
            (col("barter_count") + col("movements")).alias("barter_count"),
        )
    )
    rejected = posted.filter(isnotnull("reject_code")).select(
        *requests.columns, "reject_code"
    )
    return (
        STOCK.upsert(
            tables, balances.filter(isnotnull("qty")), balances.filter(isnull("qty"))
        )
        | JOURNAL.upsert(tables, posted)
        | REJECTED.upsert(tables, rejected, posted)
    )


def _roll_back_for_replay(
    new_barters: DataFrame, tables: Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Return the barters to settle and their parties' stock as it was before the first of them.

    A balance created by a rolled-back barter has a null `qty`.
    """
    replay_start = (
        new_barters.filter(isnotnull("steps"))
        .groupBy(*GAME_KEY)
        .agg(F.min("seq").alias("since"))
    )
    journal = JOURNAL.read_onwards(tables, replay_start.selectExpr("since AS seq"))
    recent = journal.filter(col("seq") > replay_start.agg(F.min("since")).scalar())
    to_replay = materialize(
        skew_safe_join(recent, replay_start, GAME_KEY, "inner").filter("seq > since")
    )
    rollbacks = (
        movements(to_replay)
        .groupBy(*BALANCE_KEY)
        .agg(min_by("before", "place").alias("before"), count("*").alias("undone"))
    )
    pending = new_barters.unionByName(to_replay.select(new_barters.columns))
    party = explode(array("country_id", "destination_id")).alias("country_id")
    current_stock = STOCK.read(tables, pending.select(*GAME_KEY, party))
    stock = current_stock.join(rollbacks, BALANCE_KEY, "left").selectExpr(
        *BALANCE_KEY,
        "nvl2(undone, before, qty) AS qty",
        "barter_count - coalesce(undone, 0) AS barter_count",
        "undone IS NOT NULL AS changed",
    )
    return pending, materialize(stock)
