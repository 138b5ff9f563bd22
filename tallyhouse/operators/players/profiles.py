"""Player profiles aggregated across all games and chats."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    lit,
    zeroifnull,
)

from tallyhouse.functions.columns import size_or_zero
from tallyhouse.operators.chat.fields import like_count, report_count
from tallyhouse.sources.history import read_full_ledger
from tallyhouse.sources.schemas import COUNTRY_KEY, GAME_KEY, State

_METRIC_COLUMNS = [
    "game_count",
    "medals",
    "trade_count",
    "debt_total",
    "chat_count",
    "messages_sent",
    "likes_received",
    "reports_received",
]


def player_profiles(state: State, players: DataFrame | None = None) -> DataFrame:
    """Build one profile per alias that is a country member, chat participant, sender or in `players`.

    The games, medals, trades and debt of a country are attributed in full to each of its members.
    A trade between two of a player's countries counts once. The profile also counts the player's
    chats and messages, and the likes and reports on those messages. With no matching rows, metrics
    are 0 and `last_message_at` is null. Aliases are matched exactly.

    Trades and ledger entries are pre-aggregated by country before the join to players.
    """
    members = state["countries"].select(
        *COUNTRY_KEY,
        explode(array_distinct("members.alias")).alias("alias"),
        size_or_zero("achievements.achievement_no").alias("medals"),
    )
    medals_by_game = members.groupBy("alias", *GAME_KEY).agg(
        F.sum("medals").alias("medals")
    )
    debts_by_country = read_full_ledger(state).filter("debt != 0").groupBy(*COUNTRY_KEY)
    participant_alias = explode(array_distinct("chat.participants.alias")).alias(
        "alias"
    )
    metric_dfs = [
        medals_by_game.withColumn("game_count", lit(1)),
        _count_trades_by_player(state["trades"], members),
        debts_by_country.agg(F.sum("debt").alias("debt_total")).join(
            members.drop("medals"), COUNTRY_KEY
        ),
        state["games"].select(participant_alias, lit(1).alias("chat_count")),
        state["messages"].select(
            col("sender").alias("alias"),
            lit(1).alias("messages_sent"),
            like_count().alias("likes_received"),
            report_count().alias("reports_received"),
            "ts",
        ),
        *([] if players is None else [players.select("alias")]),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .filter(isnotnull("alias"))
        .groupBy("alias")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in _METRIC_COLUMNS),
            F.max("ts").alias("last_message_at"),
        )
    )


def _count_trades_by_player(trades: DataFrame, members: DataFrame) -> DataFrame:
    """Return `trade_count` per player and country pair that includes one of the player's countries."""
    country_pair_key = [*GAME_KEY, "origin_id", "destination_id"]
    return (
        trades.groupBy(*country_pair_key)
        .agg(count("*").alias("trade_count"))
        .withColumn("country_id", explode(array("origin_id", "destination_id")))
        .join(members, COUNTRY_KEY)
        .select("alias", *country_pair_key, "trade_count")
        .distinct()
    )
