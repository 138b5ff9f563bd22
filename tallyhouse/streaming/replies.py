"""Stream-stream join of private trade proposals with their replies."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import time_bucket
from tallyhouse.operators.chat.fields import is_private, is_proposal
from tallyhouse.sources.snapshots import Changes
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start

REPLIES_TABLE = "proposal_replies"


def start_proposal_replies(
    spark: SparkSession,
    source: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    within_minutes: int = 60,
    max_lateness: str | None = None,
    salts: int = 8,
) -> StreamingQuery:
    """Join each proposal to the replies that its recipient sends within `within_minutes`.

    Either side may arrive first. The join key includes a time bucket as well as the two users,
    which reduces skew from busy pairs and compares a reply only with proposals from its own bucket
    and the previous one. Within a bucket, replies are salted across `salts` keys, and the less
    frequent proposals are replicated to each. `salts` must not change for the life of the stream.

    By default there is no watermark, so Spark retains the id and time of every private message.
    With `max_lateness`, such as "30 days", older ones are evicted from state and no longer joined.
    """
    messages = read_stream(spark, source, "messages", pace)
    private_messages = messages.filter(is_private()).dropna(
        subset=["chat_id", "ts", "sender", "recipient"]
    )
    bucket = time_bucket("ts", within_minutes)
    proposals = private_messages.filter(is_proposal()).select(
        col("message_id").alias("proposal_id"),
        "chat_id",
        col("sender").alias("proposer"),
        col("recipient").alias("partner"),
        col("ts").alias("proposed_at"),
        explode(array(bucket, bucket + 1)).alias("slot"),
        explode(lit(list(range(salts)))).alias("salt"),
    )
    replies = private_messages.select(
        col("message_id").alias("reply_id"),
        "chat_id",
        col("recipient").alias("proposer"),
        col("sender").alias("partner"),
        col("ts").alias("replied_at"),
        bucket.alias("slot"),
        pmod(F.hash("message_id"), lit(salts)).alias("salt"),
    )
    if max_lateness:
        proposals = proposals.withWatermark("proposed_at", max_lateness)
        replies = replies.withWatermark("replied_at", max_lateness)
    pairs = (
        proposals.join(replies, ["chat_id", "proposer", "partner", "slot", "salt"])
        .filter("replied_at > proposed_at")
        .filter(f"replied_at <= proposed_at + INTERVAL {within_minutes:d} MINUTES")
        .select("proposal_id", "reply_id", "chat_id", "proposed_at", "replied_at")
    )
    return start(
        pairs, output, lambda _, batch: Changes(append={REPLIES_TABLE: batch}), pace
    )
