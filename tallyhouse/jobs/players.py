"""Player-level jobs that span the economy and chat tables."""

from pyspark.sql import SparkSession

from tallyhouse.operators.players import erasure, profiles
from tallyhouse.sources.snapshots import Changes, Snapshot, publish_once


def player_profiles(
    spark: SparkSession, state: str, output: str, players: str | None = None
) -> Snapshot:
    """Write the `profiles` table, with one row per player found in the state or in `players`."""

    def build_changes() -> Changes:
        registered_df = None if players is None else spark.read.parquet(players)
        profiles_df = profiles.player_profiles(
            Snapshot.open(spark, state), registered_df
        )
        return Changes(replace={"profiles": profiles_df})

    run_params = {"job": "player_profiles", "state": state, "players": players}
    return publish_once(spark, output, run_params, build_changes)


def erase_players(
    spark: SparkSession,
    state: str,
    aliases: str,
    output: str,
    messages: str | None = None,
) -> Snapshot:
    """Atomically erase players from the games, countries and messages tables.

    All three tables are rewritten. Files from earlier snapshots and any raw exports still contain
    the players' data until their owner expires them.
    """
    tables = Snapshot.open(spark, state).with_table("messages", messages)
    run_params = {
        "job": "erase_players",
        "state": state,
        "aliases": aliases,
        "messages": messages,
    }

    def build_changes() -> Changes:
        return erasure.erase_players(tables, spark.read.parquet(aliases))

    return publish_once(spark, output, run_params, build_changes, tables)
