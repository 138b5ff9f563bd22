"""Ingest exported chat documents into tables. Rejected lines go to the `quarantine` report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.columns import size_or_zero
from tallyhouse.operators.chat.fields import first_report_at, like_count, report_count
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources import documents
from tallyhouse.sources.snapshots import Changes


def ingest_message_export(lines: DataFrame) -> Changes:
    """Store every accepted message line, including all versions, sorted by chat and timestamp.

    The `outcomes` report has one row per input line, with summary fields for the accepted ones.
    """
    parsed = materialize(documents.read_messages(lines))
    is_accepted = isnull("fault")
    offered_qty = aggregate(
        array_compact("content.proposal.offered.qty"),
        lit(None).cast("bigint"),
        lambda total, qty: coalesce(total + qty, qty),
    )
    outcomes = parsed.select("line_id", "fault", "document.*").select(
        "line_id",
        is_accepted.alias("accepted"),
        *("message_id", "chat_id", "ts", "visibility", "sender", "recipient"),
        col("content.kind").alias("content_kind"),
        "content.text",
        when(is_accepted, like_count()).alias("like_count"),
        when(is_accepted, report_count()).alias("report_count"),
        first_report_at(),
        offered_qty.alias("offered_qty"),
        "status",
        col("moderation.ts").alias("moderated_at"),
        "moderation.sanction.mute_duration",
    )
    return Changes(
        replace={
            "messages": documents.accepted(parsed).orderBy("chat_id", "ts", "line_id")
        },
        reports={"outcomes": outcomes, "quarantine": documents.refused(parsed)},
    )


def ingest_chat_export(lines: DataFrame) -> Changes:
    """Store the latest version of each chat document, with its version count in `versions`."""
    parsed = materialize(documents.read_chats(lines))
    versions = documents.accepted(parsed)
    counts = versions.groupBy("chat_id").agg(count("*").alias("versions"))
    return Changes(
        replace={
            "chats": documents.get_latest_versions(versions, "chat_id").join(
                counts, "chat_id"
            )
        },
        reports={"quarantine": documents.refused(parsed)},
    )


def summarize_chats(chats: DataFrame) -> DataFrame:
    """Return one summary row per ingested chat document."""
    return chats.select(
        "chat_id",
        "line_id",
        "versions",
        "created_at",
        "settings.allow_private",
        "settings.max_chars",
        size_or_zero("participants").alias("participant_count"),
        size_or_zero(F.filter("participants", lambda user: user["active"])).alias(
            "active_count"
        ),
        array_max("participants.joined_at").alias("last_joined_at"),
        col("stats.messages").alias("stored_messages"),
        "stats.last_message_at",
        "schema_version",
    )


def merge_message_export(messages: DataFrame, lines: DataFrame) -> Changes:
    """Upsert an export into the stored messages. A message's last line overwrites the whole row.

    The `outcomes` report labels each message as inserted, replaced or kept.
    """
    parsed = materialize(documents.read_messages(lines))
    latest = documents.get_latest_versions(
        documents.accepted(parsed), "message_id"
    ).drop("line_id")
    # Join on the exported ids only, so the stored rows avoid a shuffle when there are few ids.
    exported_ids = documents.accepted(parsed).select("message_id").distinct()
    unchanged = messages.join(exported_ids, "message_id", "left_anti")

    stored_ids = messages.selectExpr("message_id", "'replaced' AS outcome")
    upserted = latest.join(stored_ids, "message_id", "left").fillna(
        "inserted", ["outcome"]
    )
    report_cols = [
        "chat_id",
        "ts",
        "sender",
        "status",
        "content.text",
        like_count(),
        report_count(),
    ]
    outcomes = upserted.select("message_id", "outcome", *report_cols).union(
        unchanged.select("message_id", lit("kept"), *report_cols)
    )
    return Changes(
        replace={"messages": unchanged.unionByName(latest)},
        reports={"outcomes": outcomes, "quarantine": documents.refused(parsed)},
    )
