"""Moderation reports: sanctioned messages, the review queue and chat rule violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    char_length,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
    when,
)

from tallyhouse.functions.columns import all_matching_codes, size_or_zero
from tallyhouse.functions.times import (
    MAX_TIMESTAMP,
    MICROS_PER_MINUTE,
    timestamp_literal,
)
from tallyhouse.operators.chat.directory import explode_participants
from tallyhouse.operators.chat.fields import (
    first_report_at,
    is_private,
    only,
    report_count,
)
from tallyhouse.plans.ordering import OrderedGroups, with_row_number, aggregate_as_of
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import skew_safe_join

_SENDER_KEY = ["chat_id", "sender"]


def messages_by_status(
    messages: DataFrame, statuses: Sequence[str] = ("moderado", "eliminado")
) -> DataFrame:
    """Return the messages in `statuses`, with their report, moderation and sanction details."""
    return messages.filter(col("status").isin(*statuses)).select(
        "message_id",
        *_SENDER_KEY,
        "status",
        report_count(),
        first_report_at(),
        col("moderation.ts").alias("moderated_at"),
        "moderation.moderator",
        "moderation.reason",
        "moderation.action",
        col("moderation.sanction.kind").alias("sanction_kind"),
        "moderation.sanction.mute_duration",
    )


def moderation_queue(messages: DataFrame) -> DataFrame:
    """Return reported messages awaiting moderation, ranked by `priority` within each chat.

    Messages are ordered by distinct reporter count descending, then by earliest report. If none
    of a message's reports has a timestamp, its wait time is unknown and it sorts last among ties.
    """
    reporters = array_distinct(array_compact("interactions.reports.reporter"))
    pending = (
        only(messages, chat_id=None)
        .filter(~col("status").isin("moderado", "eliminado").eqNullSafe(True))
        .filter(isnull("moderation") & (report_count() > 0))
        .withColumn("reporter_count", size_or_zero(reporters))
        .select(
            "message_id",
            *_SENDER_KEY,
            "content.text",
            "reporter_count",
            first_report_at(),
        )
    )
    order = [
        -col("reporter_count"),
        isnull("first_report_at"),
        "first_report_at",
        "message_id",
    ]
    return with_row_number(pending, ["chat_id"], order, "priority")


def chat_rule_violations(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Return one row per message and violated chat `rule`. Null settings are not enforced."""
    message_attrs = messages.select(
        "message_id",
        *_SENDER_KEY,
        is_private().alias("is_private"),
        char_length("content.text").alias("chars"),
        (size_or_zero("content.emojis") > 0).alias("has_emojis"),
    )
    settings = chats.selectExpr("chat_id", "settings.*", "true AS known")
    participants = explode_participants(chats).selectExpr(
        "chat_id", "alias AS sender", "true AS listed"
    )
    violations = all_matching_codes(
        UNKNOWN_CHAT=isnull("known"),
        NOT_PARTICIPANT=col("known") & isnull("listed"),
        PRIVATE_NOT_ALLOWED=col("is_private") & ~col("allow_private"),
        TOO_LONG=col("chars") > col("max_chars"),
        EMOJIS_NOT_ALLOWED=col("has_emojis") & ~col("allow_emojis"),
    )
    joined = skew_safe_join(
        message_attrs.join(settings, "chat_id", "left"),
        participants.distinct(),
        _SENDER_KEY,
    )
    return joined.select("message_id", explode(violations).alias("rule"), "chat_id")


def messages_while_muted(messages: DataFrame) -> DataFrame:
    """Return messages sent while the sender was muted in that chat for a different message.

    Uses a sweep line over mute start and end events and the messages, so the cost per sender is
    the sum of their mutes and messages rather than the product. Mute end times are capped at
    `MAX_TIMESTAMP`.
    """
    minutes = col("moderation.sanction.mute_duration")
    start = when(minutes > 0, col("moderation.ts"))
    end_micros = try_add(
        unix_micros(start), try_multiply(minutes, lit(MICROS_PER_MINUTE))
    )
    end = when(
        start.isNotNull(),
        least(timestamp_micros(end_micros), timestamp_literal(MAX_TIMESTAMP)),
    )
    sent_messages = only(messages, chat_id=None, sender=None).select(
        "message_id", *_SENDER_KEY, "ts", start.alias("own_start"), end.alias("own_end")
    )
    with_mute_state = aggregate_as_of(
        only(sent_messages, ts=None),
        _build_mute_events(only(sent_messages, own_start=None)),
        _SENDER_KEY,
        "ts",
        "message_id",
        in_force=(F.sum, "change"),
        last_end=(F.max, "end"),
        second_end=(F.max, "runner_up"),
    )
    # A message can fall within the mute it triggered, so exclude that mute.
    in_own_mute = expr("own_start <= ts AND ts < own_end").eqNullSafe(True)
    own_mute_ends_last = in_own_mute & (col("own_end") == col("last_end"))
    return with_mute_state.select(
        "message_id",
        *_SENDER_KEY,
        "ts",
        (col("in_force") - in_own_mute.cast("bigint")).alias("mute_count"),
        when(own_mute_ends_last, col("second_end"))
        .otherwise(col("last_end"))
        .alias("muted_until"),
    ).filter("mute_count > 0")


def _build_mute_events(mutes: DataFrame) -> DataFrame:
    """Emit two events per mute, with `change` set to +1 at its start and -1 at its end.

    A start event also carries the mute's `end` and a `runner_up`: the minimum of that end and the
    latest end among preceding mutes. The running maximum of `runner_up` is therefore the
    second-latest end so far.
    """
    ordered_mutes = OrderedGroups.of(
        materialize(mutes), _SENDER_KEY, ["own_start", "message_id"]
    )
    events_sql = """stack(2,
        own_start, 1, own_end, nvl2(end_so_far, least(own_end, end_so_far), NULL),
        own_end, -1, NULL, NULL) AS (ts, change, end, runner_up)"""
    with_latest_end = ordered_mutes.with_preceding(end_so_far=(F.max, "own_end")).rows()
    return materialize(with_latest_end.selectExpr(*_SENDER_KEY, events_sql))
