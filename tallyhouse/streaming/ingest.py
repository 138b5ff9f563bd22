"""Continuous ingestion of exported message documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import MINUTES_PER_DAY, time_bucket
from tallyhouse.plans.scratch import as_table
from tallyhouse.sources import documents
from tallyhouse.sources.snapshots import Changes, Snapshot
from tallyhouse.streaming.live_tables import LiveTable
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start

MESSAGES = LiveTable("messages", "week", ["message_id"])
QUARANTINE_TABLE = "quarantine"


def start_message_ingest(
    spark: SparkSession, source: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate messages, keeping the version with the highest line id and counting `deliveries`.

    The state store holds that version, so a batch looks up only its own messages. The table is
    partitioned by the `week` a message was sent, counted from the Unix epoch, or 0 if `ts` is null.
    """
    lines = documents.read_messages(read_stream(spark, source, "dump_lines", pace))
    rejected_record = when(
        isnotnull("fault"), struct("line_id", "source", "body", "fault")
    )
    week = zeroifnull(time_bucket("document.ts", 7 * MINUTES_PER_DAY)).alias("week")
    latest = lines.groupBy("document.message_id", rejected_record.alias("refusal")).agg(
        max_by(struct("document.*", "line_id", week), "line_id").alias("version"),
        count("*").alias("deliveries"),
        collect_set(week).alias("weeks"),
    )
    return start(latest, output, _ingest_batch, pace, mode="update")


def _ingest_batch(tables: Snapshot, changed: DataFrame) -> Changes:
    changed = as_table(changed)
    valid_df = changed.filter(isnull("refusal"))
    # A new version may have a different timestamp, so delete the message from its previous weeks.
    delete_keys = valid_df.select("message_id", explode("weeks").alias("week"))
    message_changes = MESSAGES.upsert(
        tables, valid_df.select("version.*", "deliveries"), delete_keys
    )
    return message_changes | Changes(
        append={QUARANTINE_TABLE: documents.refused(changed.select("refusal.*"))}
    )
