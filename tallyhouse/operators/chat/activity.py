"""Sender activity metrics and like-based influence ranking."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.times import utc_date
from tallyhouse.operators.chat.fields import only
from tallyhouse.plans.graphs import pagerank
from tallyhouse.plans.scratch import materialize

_SKETCH_BITS = 14
"""HyperLogLog precision: 2**14 buckets give a standard error of about 0.8%."""


def messages_per_sender(messages: DataFrame, chat_id: str | None = None) -> DataFrame:
    """Count messages per chat and sender. Null senders form a single group."""
    by_sender = only(messages, chat_id=chat_id).groupBy("chat_id", "sender")
    return by_sender.agg(count("*").alias("message_count"))


def top_sender(
    messages: DataFrame, chat_id: str | None = None, k: int = 1
) -> DataFrame:
    """Return the `k` most active senders in each chat, breaking ties by ascending alias."""
    rank_window = Window.partitionBy("chat_id").orderBy(
        desc("message_count"), asc_nulls_last("sender")
    )
    counts_df = messages_per_sender(messages, chat_id)
    # Spark limits each task to k rows per chat before the window shuffle.
    ranked_df = counts_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).selectExpr(
        "chat_id", "sender AS alias", "message_count AS messages_sent"
    )


def approx_active_senders(messages: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct senders per UTC day and over a trailing window of `days` days.

    Builds one HyperLogLog sketch per day and merges the daily sketches for each window.
    """
    daily_df = (
        only(messages, ts=None, sender=None)
        .groupBy(utc_date("ts").alias("sent_on"))
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg(xxhash64("sender"), _SKETCH_BITS).alias("senders"),
        )
    )
    is_same_day = col("age") == 0
    return (
        daily_df.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("sent_on", "age").alias("day"))
        .agg(
            F.max(when(is_same_day, col("messages"))).alias("message_count"),
            F.max(when(is_same_day, hll_sketch_estimate("senders"))).alias(
                "daily_senders"
            ),
            hll_sketch_estimate(hll_union_agg("senders")).alias("weekly_senders"),
        )
        .filter(isnotnull("message_count"))
    )


def approx_heavy_senders(
    messages: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find heavy hitters: users who sent at least `share` of all messages.

    Uses a fixed-size sketch in a single pass. Estimates are within `error` of the true count, as a
    fraction of the total. There are no false negatives, and no user below `share - 2 * error` is
    returned.
    """
    # A frequent-items sketch with n counters has an error of at most 3.5 / n of the total.
    num_counters = ceil(3.5 / error)
    top_k = ceil(1 / (share - 2 * error))
    top_k_df = only(messages, sender=None).agg(
        call_function("approx_top_k", "sender", lit(top_k), lit(num_counters)).alias(
            "top"
        ),
        count("*").alias("total_messages"),
    )
    estimates = inline("top").alias("sender", "estimated_messages")
    is_heavy_hitter = col("estimated_messages") >= (share - error) * col(
        "total_messages"
    )
    return top_k_df.select(estimates, "total_messages").filter(is_heavy_hitter)


def chat_influence_rank(
    messages: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute PageRank for all players, treating each like as an edge from liker to sender.

    Likes are deduplicated per player and message, and self-likes are ignored.
    """
    likers = coalesce("interactions.likes", array())
    node = explode(array_union(likers, array("sender")))
    edges_df = materialize(
        only(
            messages.select(node.alias("node"), col("sender").alias("target")),
            node=None,
        )
        .groupBy("node", "target")
        .agg(count("*").alias("weight"))
    )
    scores_df = pagerank(
        edges_df.select("node").distinct(),
        edges_df.filter("node != target"),
        damping,
        steps,
    )
    return scores_df.toDF("alias", "influence")
