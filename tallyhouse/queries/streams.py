"""Queries that run a streaming job until it has processed all available input files."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.chat.fields import like_count, report_count
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.sources.round_ranges import RANGE_COLUMN
from tallyhouse.streaming import alerts, barters, counters, ingest, replies, sessions
from tallyhouse.streaming.runner import get_latest_snapshot


def stream_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest exported version of each message with its delivery count."""
    output_path = new_scratch_path(spark, "stream_message_ingest")
    ingest.start_message_ingest(spark, folder, output_path).awaitTermination()
    messages = ingest.MESSAGES.read(get_latest_snapshot(spark, output_path))
    summary_cols = ["chat_id", "ts", "sender", "status", like_count(), report_count()]
    return messages.select("message_id", "line_id", "deliveries", *summary_cols)


def stream_chat_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily message, like and report counts for each chat."""
    output_path = new_scratch_path(spark, "stream_chat_counters")
    counters.start_chat_counters(spark, folder, output_path).awaitTermination()
    return counters.CHAT_COUNTERS.read(get_latest_snapshot(spark, output_path))


def stream_chat_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chat's sessions, split on inactivity gaps longer than 30 minutes."""
    output_path = new_scratch_path(spark, "stream_chat_sessions")
    sessions.start_chat_sessions(spark, folder, output_path).awaitTermination()
    return sessions.SESSIONS.read(get_latest_snapshot(spark, output_path))


def stream_report_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the senders reported by at least three users in the same chat on the same day."""
    output_path = new_scratch_path(spark, "stream_report_alerts")
    alerts.start_report_alerts(spark, folder, output_path).awaitTermination()
    return alerts.ALERTS.read(get_latest_snapshot(spark, output_path))


def stream_proposal_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Join each private trade proposal to the replies sent within one hour."""
    output_path = new_scratch_path(spark, "stream_proposal_replies")
    replies.start_proposal_replies(spark, folder, output_path).awaitTermination()
    return get_latest_snapshot(spark, output_path)[replies.REPLIES_TABLE]


def stream_quota_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return consumption, remaining PBN quota and overproduction per balance and period."""
    output_path = new_scratch_path(spark, "stream_quota_monitor")
    counters.start_quota_monitor(spark, folder, folder, output_path).awaitTermination()
    return counters.QUOTA_MONITOR.read(get_latest_snapshot(spark, output_path)).drop(
        RANGE_COLUMN
    )


def stream_barter_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Settle the barter stream in request order and return the resulting stock."""
    output_path = new_scratch_path(spark, "stream_barter_settlement")
    barters.start_barter_settlement(
        spark, folder, folder, output_path
    ).awaitTermination()
    return barters.STOCK.read(get_latest_snapshot(spark, output_path))
