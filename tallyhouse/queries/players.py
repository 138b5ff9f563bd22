"""Player queries that span economy and chat data."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import players as jobs
from tallyhouse.operators.players import erasure
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.sources.snapshots import Snapshot


def player_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each known player's games, medals, trades, debt and chat activity."""
    return jobs.player_profiles(
        spark, folder, new_scratch_path(spark, "player_profiles")
    )["profiles"]


def erase_players(spark: SparkSession, folder: str) -> DataFrame:
    """Erase players who are inactive in all their chats and return the affected rows."""
    aliases_path = new_scratch_path(spark, "closed_accounts")
    output_path = new_scratch_path(spark, "erase_players")
    erasure.closed_accounts(Snapshot.open(spark, folder)["games"]).write.parquet(
        aliases_path
    )
    return jobs.erase_players(spark, folder, aliases_path, output_path)["erasures"]
