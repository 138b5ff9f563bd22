"""Jobs that maintain the chat tables."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tallyhouse.operators.chat import directory, histories
from tallyhouse.sources.documents import serialize_chats, serialize_messages
from tallyhouse.sources.snapshots import Changes, Snapshot, publish_once


def refresh_chat_statistics(spark: SparkSession, state: str, output: str) -> Snapshot:
    """Recompute each chat's stored statistics from its messages."""
    return _run_refresh_job(spark, directory.refresh_chat_statistics, state, output)


def refresh_participant_statistics(
    spark: SparkSession, state: str, output: str
) -> Snapshot:
    """Recompute each chat participant's stored counters from the messages."""
    return _run_refresh_job(
        spark, directory.refresh_participant_statistics, state, output
    )


def store_chat_timeline(spark: SparkSession, state: str, output: str) -> Snapshot:
    """Write the `timeline` table in sorted order so that single-chat reads scan few files."""

    def build_changes() -> Changes:
        timeline_df = histories.chat_timeline(Snapshot.open(spark, state)["messages"])
        return Changes(replace={"timeline": timeline_df})

    return publish_once(
        spark, output, {"job": "store_chat_timeline", "state": state}, build_changes
    )


def export_chat_documents(spark: SparkSession, state: str, output: str) -> Snapshot:
    """Export `messages` and `chats` as JSON Lines in the chat database's native format.

    The output round-trips through the ingest jobs with millisecond precision.
    """

    def build_changes() -> Changes:
        tables = Snapshot.open(spark, state)
        messages = serialize_messages(tables["messages"])
        chats = serialize_chats(tables["games"])
        return Changes(documents={"messages": messages, "chats": chats})

    return publish_once(
        spark, output, {"job": "export_chat_documents", "state": state}, build_changes
    )


def _run_refresh_job(
    spark: SparkSession, operator: Callable[..., Changes], state: str, output: str
) -> Snapshot:
    tables = Snapshot.open(spark, state)
    run_params = {"job": operator.__name__, "state": state}
    return publish_once(
        spark,
        output,
        run_params,
        lambda: operator(tables["games"], tables["messages"]),
        tables,
    )
