"""Streaming sessionization of chat messages by inactivity gap.

Spark's session windows process a whole chat in one task and require a watermark, which drops late
messages. This module instead uses a stateful aggregation to group messages into time slots the
length of the gap. Messages in the same slot always belong to the same session, so sessions can be
built from slots alone, and even the busiest chat has only 48 slots a day at the default gap. A late
message reopens the adjacent sessions and may merge them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import time_bucket
from tallyhouse.operators.chat.fields import only
from tallyhouse.plans.ordering import OrderedGroups
from tallyhouse.plans.scratch import as_table, materialize
from tallyhouse.sources.snapshots import Changes, Snapshot
from tallyhouse.streaming.live_tables import LiveTable, by_range
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start

_SLOT_KEY = ["chat_id", "slot"]
_SPAN_COLUMNS = ["chat_id", "started_at", "ended_at"]
_END_WEEK_PARTITION = by_range("unix_seconds(ended_at)", 7 * 24 * 3600)
SESSIONS = LiveTable("sessions", _END_WEEK_PARTITION, ["chat_id", "started_at"])
_PRESENCE = LiveTable("presence", by_range("slot", 7 * 48), [*_SLOT_KEY, "speaker"])


def start_chat_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Start a query that splits each chat into sessions at inactivity gaps longer than `gap_minutes`."""
    messages_df = only(
        read_stream(spark, source, "messages", pace), chat_id=None, ts=None
    )
    # Wrap the sender in a struct so that a null sender behaves like any other key value.
    slot = time_bucket("ts", gap_minutes).alias("slot")
    speaker = struct("sender").alias("speaker")
    presence_df = messages_df.groupBy("chat_id", slot, speaker).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        count("*").alias("messages"),
    )
    batch_handler = partial(_update_sessions, gap_minutes=gap_minutes)
    return start(presence_df, output, batch_handler, pace, mode="update")


def _update_sessions(tables: Snapshot, changed: DataFrame, gap_minutes: int) -> Changes:
    updates_df = as_table(changed)
    spans_df = _aggregate_time_bounds(updates_df, *_SLOT_KEY)
    reopened_df = _find_adjacent_sessions(
        spans_df.select(_SPAN_COLUMNS), tables, gap_minutes
    )
    merged_df = _merge_spans(
        spans_df.unionByName(reopened_df, allowMissingColumns=True), gap_minutes
    )

    slots = sequence(
        time_bucket("started_at", gap_minutes), time_bucket("ended_at", gap_minutes)
    )
    session_slots_df = merged_df.withColumn("slot", explode(slots))
    presence_df = updates_df
    if _PRESENCE.name in tables:
        existing_df = _PRESENCE.read(tables, session_slots_df.select(_SLOT_KEY))
        presence_df = updates_df.unionByName(
            existing_df.join(updates_df, list(_PRESENCE.key), "left_anti")
        )
    sessions_df = (
        session_slots_df.join(
            presence_df.select(*_SLOT_KEY, "speaker.sender", "messages"), _SLOT_KEY
        )
        .groupBy(*_SPAN_COLUMNS)
        .agg(
            F.sum("messages").alias("message_count"),
            count_distinct("sender").alias("sender_count"),
        )
    )
    # A reopened session's key or week partition may change, so its old row must be removed.
    return SESSIONS.upsert(tables, sessions_df, reopened_df) | _PRESENCE.upsert(
        tables, updates_df
    )


def _aggregate_time_bounds(spans_df: DataFrame, *keys: str) -> DataFrame:
    bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    return spans_df.groupBy(*keys).agg(*bounds)


def _gap_interval(minutes: int) -> Column:
    return make_dt_interval(mins=lit(minutes))


def _find_adjacent_sessions(
    spans_df: DataFrame, tables: Snapshot, gap_minutes: int
) -> DataFrame:
    """Return the stored sessions within `gap_minutes` of the time range of each chat's new spans."""
    if SESSIONS.name not in tables:
        return spans_df.limit(0)
    bounds_df = _aggregate_time_bounds(spans_df, "chat_id").select(
        "chat_id",
        (col("started_at") - _gap_interval(gap_minutes)).alias("earliest"),
        (col("ended_at") + _gap_interval(gap_minutes)).alias("latest"),
    )
    recent_df = SESSIONS.read_onwards(
        tables, bounds_df.selectExpr("earliest AS ended_at")
    )
    joined_df = recent_df.join(bounds_df, "chat_id")
    return materialize(
        joined_df.filter("ended_at >= earliest AND started_at <= latest").select(
            _SPAN_COLUMNS
        )
    )


def _merge_spans(spans_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge the spans in each chat that overlap or are at most `gap_minutes` apart."""
    is_new_session = col("started_at") > col("end_so_far") + _gap_interval(gap_minutes)
    numbered_spans = (
        OrderedGroups.of(spans_df, ["chat_id"], ["started_at", "slot"])
        .with_preceding(end_so_far=(F.max, "ended_at"))
        .with_running(session_no=(F.sum, when(is_new_session, 1).otherwise(0)))
    )
    return _aggregate_time_bounds(
        numbered_spans.rows(), "chat_id", "session_no"
    ).select(_SPAN_COLUMNS)
