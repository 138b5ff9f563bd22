"""Time-ordered message histories by chat, thread or user.

Each history has a 1-based `position` column, with ties broken by message id. All chats and users
are included unless an argument selects one, in which case the filter is pushed down to the scan.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode

from tallyhouse.functions.times import timestamp_literal, latest_first_sort_keys
from tallyhouse.operators.chat.fields import (
    is_private,
    is_public,
    like_count,
    only,
    report_count,
)
from tallyhouse.plans.ordering import OrderedGroups, with_row_number

_CHRONOLOGICAL_ORDER = ["ts", "message_id"]


def public_history(messages: DataFrame, chat_id: str | None = None) -> DataFrame:
    """Return each chat's public messages, including moderated ones, with like and report counts."""
    public_df = only(messages.filter(is_public()), chat_id=chat_id).select(
        "message_id",
        "chat_id",
        "ts",
        "sender",
        "content.text",
        like_count(),
        report_count(),
    )
    return with_row_number(public_df, ["chat_id"], _CHRONOLOGICAL_ORDER).select(
        "message_id",
        "chat_id",
        "position",
        "ts",
        "sender",
        "text",
        "like_count",
        "report_count",
    )


def private_history(
    messages: DataFrame, chat_id: str | None = None, alias: str | None = None
) -> DataFrame:
    """Return the private messages that each user sent or received in each chat."""
    private_df = only(messages.filter(is_private()), chat_id=chat_id)
    if alias is not None:
        private_df = private_df.filter(
            (col("sender") == alias) | (col("recipient") == alias)
        )
    participant = explode(array_distinct(array("sender", "recipient"))).alias("alias")
    exploded_df = private_df.select(
        participant,
        "message_id",
        "chat_id",
        "ts",
        "sender",
        "recipient",
        "content.text",
        like_count(),
    )
    return with_row_number(
        only(exploded_df, alias=alias), ["chat_id", "alias"], _CHRONOLOGICAL_ORDER
    ).select("alias", "message_id", "chat_id", "position", *exploded_df.columns[3:])


def chat_timeline(messages: DataFrame, chat_id: str | None = None) -> DataFrame:
    """Return all messages, regardless of visibility or status, sorted by chat and time."""
    detail_cols = ["ts", "visibility", "sender", "recipient", "status"]
    timeline_df = only(messages, chat_id=chat_id).selectExpr(
        "message_id",
        "chat_id",
        *detail_cols,
        "content.kind AS content_kind",
        "content.text"
    )
    ordered_groups = OrderedGroups.of(
        timeline_df, ["chat_id"], _CHRONOLOGICAL_ORDER
    ).in_key_order()
    return (
        ordered_groups.with_position("position")
        .rows()
        .select(
            "message_id", "chat_id", "position", *detail_cols, "content_kind", "text"
        )
        .sortWithinPartitions("chat_id", "position")
    )


def private_threads(
    messages: DataFrame,
    chat_id: str | None = None,
    sender: str | None = None,
    recipient: str | None = None,
) -> DataFrame:
    """Return private messages by chat, sender and recipient. Replies form a separate thread."""
    thread_key = ["chat_id", "sender", "recipient"]
    filtered_df = only(messages, chat_id=chat_id, sender=sender, recipient=recipient)
    private_df = filtered_df.filter(is_private()).select(
        "message_id", *thread_key, "ts", "content.text"
    )
    return (
        OrderedGroups.of(private_df, thread_key, _CHRONOLOGICAL_ORDER)
        .with_position("position", size="thread_size")
        .rows()
        .select("message_id", *thread_key, "position", "thread_size", "ts", "text")
    )


def sent_by_user(messages: DataFrame, alias: str | None = None) -> DataFrame:
    """Return each user's sent messages across all chats, newest first."""
    detail_cols = ["chat_id", "ts", "visibility", "recipient"]
    sent_df = only(messages, sender=alias).select(
        "message_id", "sender", *detail_cols, "content.text"
    )
    return with_row_number(
        sent_df, ["sender"], [*latest_first_sort_keys("ts"), "message_id"]
    ).select("message_id", "sender", "position", *detail_cols, "text")


def received_by_user(messages: DataFrame, alias: str | None = None) -> DataFrame:
    """Return each user's received messages across all chats, newest first."""
    return _build_inbox(messages, alias, [*latest_first_sort_keys("ts"), "message_id"])


def private_inbox_between(
    messages: DataFrame, start: datetime, end: datetime, alias: str | None = None
) -> DataFrame:
    """Return each user's private messages received in the range [`start`, `end`), oldest first."""
    in_range = (col("ts") >= timestamp_literal(start)) & (
        col("ts") < timestamp_literal(end)
    )
    return _build_inbox(
        messages.filter(is_private() & in_range), alias, _CHRONOLOGICAL_ORDER
    )


def _build_inbox(messages: DataFrame, alias: str | None, order_by: list) -> DataFrame:
    detail_cols = ["chat_id", "ts", "sender"]
    received_df = only(messages, recipient=alias)
    received_df = received_df.select(
        "message_id", "recipient", *detail_cols, "content.text"
    )
    return with_row_number(received_df, ["recipient"], order_by).select(
        "message_id", "recipient", "position", *detail_cols, "text"
    )
