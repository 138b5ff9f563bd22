"""Listings and stored counters for the chat documents embedded in game records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    transform,
)

from tallyhouse.functions.times import latest_first_sort_keys
from tallyhouse.operators.chat.fields import (
    is_private,
    is_public,
    like_count,
    only,
    report_count,
)
from tallyhouse.plans.ordering import with_row_number
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.sources.schemas import conform_to_schema
from tallyhouse.sources.snapshots import Changes


def extract_chats(games: DataFrame) -> DataFrame:
    """Return one row per chat document, using the game id as `chat_id`."""
    return games.filter(isnotnull("chat")).select(
        col("game_id").alias("chat_id"), "chat.*"
    )


def explode_participants(chats: DataFrame) -> DataFrame:
    """Return one row per participant entry with a non-null alias."""
    return only(chats.select("chat_id", inline("participants")), alias=None)


def chats_by_creation(chats: DataFrame) -> DataFrame:
    """Rank chats by creation time, with `creation_rank` 1 for the oldest."""
    created_df = chats.select("chat_id", "created_at")
    return with_row_number(created_df, [], ["created_at", "chat_id"], "creation_rank")


def chats_by_last_message(chats: DataFrame) -> DataFrame:
    """Rank chats by their stored last message time, with `activity_rank` 1 for the most recent."""
    activity_df = chats.select("chat_id", "stats.last_message_at")
    return with_row_number(
        activity_df,
        [],
        [*latest_first_sort_keys("last_message_at"), "chat_id"],
        "activity_rank",
    )


def chat_directory(chats: DataFrame) -> DataFrame:
    """Return all chats, ranked both by creation time and by recent activity."""
    ranked_df = chats_by_creation(chats).join(chats_by_last_message(chats), "chat_id")
    return ranked_df.select(
        "chat_id", "created_at", "last_message_at", "creation_rank", "activity_rank"
    )


def active_participants(chats: DataFrame, alias: str | None = None) -> DataFrame:
    """Return each user's active chats, with the earliest join time and their active chat count."""
    active_df = (
        only(explode_participants(chats).filter("active"), alias=alias)
        .groupBy("alias", "chat_id")
        .agg(F.min("joined_at").alias("joined_at"))
    )
    counts_df = active_df.groupBy("alias").agg(count("*").alias("active_chats"))
    return skew_safe_join(active_df, counts_df, ["alias"], "inner")


def check_unique_participants(chats: DataFrame) -> DataFrame:
    """Return the aliases that are duplicated within a chat's participant list."""
    by_participant = explode_participants(chats).groupBy("chat_id", "alias")
    return by_participant.agg(count("*").alias("listings")).filter("listings > 1")


def message_stat_aggregates() -> list[Column]:
    """Return the aggregate expressions for a chat's stored statistics, in schema order."""
    return [
        count("*").alias("total_messages"),
        count_if(is_public()).alias("public_messages"),
        count_if(is_private()).alias("private_messages"),
        F.sum(like_count()).alias("likes"),
        F.sum(report_count()).alias("reports"),
        F.max("ts").alias("last_message_at"),
    ]


def refresh_chat_statistics(games: DataFrame, messages: DataFrame) -> Changes:
    """Recompute each chat's statistics from its messages and update the chat document.

    The `chat_statistics` report contains the new values and whether the stored ones were stale.
    """
    stats_df = messages.groupBy(col("chat_id").alias("game_id")).agg(
        *message_stat_aggregates()
    )
    stat_cols = stats_df.columns[1:]
    recomputed_df = materialize(
        games.join(stats_df, "game_id", "left").fillna(0, stat_cols)
    )
    stats = struct(*stat_cols).cast(games.schema["chat"].dataType["stats"].dataType)
    was_stale = ~stats.eqNullSafe(col("chat.stats"))
    refreshed_df = recomputed_df.withColumn(
        "chat", col("chat").withField("stats", stats)
    )
    report_df = recomputed_df.filter(isnotnull("chat")).select(
        col("game_id").alias("chat_id"), *stat_cols, was_stale.alias("was_stale")
    )
    return Changes(
        replace={"games": conform_to_schema(refreshed_df, "games")},
        reports={"chat_statistics": report_df},
    )


def refresh_participant_statistics(games: DataFrame, messages: DataFrame) -> Changes:
    """Recompute messages sent and reports received, and update each chat's participant array.

    The `participant_statistics` report contains the new values, one row per chat and alias.
    """
    stat_cols = ["messages_sent", "reports_received"]
    stats_df = messages.groupBy("chat_id", col("sender").alias("alias")).agg(
        count("*").alias("messages_sent"),
        F.sum(report_count()).alias("reports_received"),
    )
    positions_df = extract_chats(games).select(
        "chat_id", posexplode("participants.alias").alias("place", "alias")
    )
    recomputed_df = materialize(
        positions_df.join(stats_df, ["chat_id", "alias"], "left").fillna(0, stat_cols)
    )

    # Each array has the same length as its source participant array, so the indices line up.
    stat_arrays_df = recomputed_df.groupBy(col("chat_id").alias("game_id")).agg(
        sort_array(collect_list(struct("place", *stat_cols))).alias("recounted")
    )

    def update_participant(participant: Column, index: Column) -> Column:
        for name in stat_cols:
            participant = participant.withField(name, get("recounted", index)[name])
        return participant

    chat = col("chat").withField(
        "participants", transform("chat.participants", update_participant)
    )
    refreshed_df = (
        games.join(stat_arrays_df, "game_id", "left")
        .withColumn("chat", chat)
        .select(games.columns)
    )
    report_df = only(recomputed_df, alias=None).drop("place").distinct()
    return Changes(
        replace={"games": refreshed_df}, reports={"participant_statistics": report_df}
    )
