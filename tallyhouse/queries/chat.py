"""Queries for chat history, activity metrics, content and moderation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object, lit

from tallyhouse.jobs import chat as jobs
from tallyhouse.operators.chat import (
    activity,
    content,
    directory,
    histories,
    moderation,
)
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.sources.snapshots import Snapshot

INBOX_START = datetime(2025, 3, 1, tzinfo=UTC)
INBOX_END = datetime(2025, 6, 1, tzinfo=UTC)


def public_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chat's public messages in chronological order, with like and report counts."""
    return histories.public_history(Snapshot.open(spark, folder)["messages"])


def private_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's sent and received private messages per chat, in chronological order."""
    return histories.private_history(Snapshot.open(spark, folder)["messages"])


def chat_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Write each chat's complete timeline and return the stored table."""
    output_path = new_scratch_path(spark, "chat_timeline")
    return jobs.store_chat_timeline(spark, folder, output_path)["timeline"]


def private_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each one-way private thread in chronological order."""
    return histories.private_threads(Snapshot.open(spark, folder)["messages"])


def sent_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's sent messages, newest first."""
    return histories.sent_by_user(Snapshot.open(spark, folder)["messages"])


def received_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's received messages, newest first."""
    return histories.received_by_user(Snapshot.open(spark, folder)["messages"])


def private_inbox_between(spark: SparkSession, folder: str) -> DataFrame:
    """Return the private messages each user received from March through May 2025, oldest first."""
    messages = Snapshot.open(spark, folder)["messages"]
    return histories.private_inbox_between(messages, INBOX_START, INBOX_END)


def messages_per_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages per chat and sender."""
    return activity.messages_per_sender(Snapshot.open(spark, folder)["messages"])


def top_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most active sender in each chat."""
    return activity.top_sender(Snapshot.open(spark, folder)["messages"])


def approx_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing seven-day active user counts."""
    return activity.approx_active_senders(Snapshot.open(spark, folder)["messages"])


def approx_heavy_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users who sent at least 0.5% of all messages."""
    return activity.approx_heavy_senders(Snapshot.open(spark, folder)["messages"])


def chat_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score each player's influence based on likes received from other influential players."""
    return activity.chat_influence_rank(Snapshot.open(spark, folder)["messages"])


def chat_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return all chats, ranked by age and by recent activity."""
    chats = directory.extract_chats(Snapshot.open(spark, folder)["games"])
    return directory.chat_directory(chats)


def active_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chats in which each user is active."""
    chats = directory.extract_chats(Snapshot.open(spark, folder)["games"])
    return directory.active_participants(chats)


def check_unique_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate participant aliases within each chat."""
    chats = directory.extract_chats(Snapshot.open(spark, folder)["games"])
    return directory.check_unique_participants(chats)


def refresh_chat_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each chat's statistics and flag whether the stored values were stale."""
    output_path = new_scratch_path(spark, "refresh_chat_statistics")
    return jobs.refresh_chat_statistics(spark, folder, output_path)["chat_statistics"]


def refresh_participant_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each participant's message and report counts."""
    output_path = new_scratch_path(spark, "refresh_participant_statistics")
    return jobs.refresh_participant_statistics(spark, folder, output_path)[
        "participant_statistics"
    ]


def messages_by_content_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message with the fields specific to its content type."""
    return content.messages_by_content_type(Snapshot.open(spark, folder)["messages"])


def trade_proposal_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return every item offered or requested in a trade proposal."""
    return content.trade_proposal_items(Snapshot.open(spark, folder)["messages"])


def messages_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return moderated and removed messages with their reports and sanctions."""
    return moderation.messages_by_status(Snapshot.open(spark, folder)["messages"])


def moderation_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chat's reported messages pending moderation, highest priority first."""
    return moderation.moderation_queue(Snapshot.open(spark, folder)["messages"])


def chat_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chat rules that each message violates."""
    tables = Snapshot.open(spark, folder)
    return moderation.chat_rule_violations(
        tables["messages"], directory.extract_chats(tables["games"])
    )


def messages_while_muted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages sent while their sender was muted in that chat."""
    return moderation.messages_while_muted(Snapshot.open(spark, folder)["messages"])


def export_chat_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export messages and chats as JSON and return each document with its extracted IDs and date."""
    exported = jobs.export_chat_documents(
        spark, folder, new_scratch_path(spark, "export_chat_documents")
    )

    def extract_json_fields(source: str, **json_paths: str) -> DataFrame:
        fields = (
            get_json_object("body", f"$.{json_paths[name]}").alias(name)
            for name in json_paths
        )
        return exported[source].select(lit(source).alias("source"), *fields, "body")

    messages = extract_json_fields(
        "messages", doc_id="_id.$oid", chat_id="chat_id", date_text="timestamp.$date"
    )
    chats = extract_json_fields(
        "chats", doc_id="_id", chat_id="_id", date_text="fecha_creacion.$date"
    )
    return messages.union(chats)
