"""Alerts for moderators when several users report the same sender."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, row_number
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import utc_date
from tallyhouse.plans.scratch import as_table
from tallyhouse.sources.snapshots import Changes, Snapshot
from tallyhouse.streaming.live_tables import LiveTable, partition_by_week
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start

_ALERT_KEY = ["chat_id", "sender", "day"]
_REPORTER_KEY = [*_ALERT_KEY, "reporter"]
ALERTS = LiveTable("alerts", partition_by_week("day"), _ALERT_KEY)
_REPORTERS = LiveTable("reporters", partition_by_week("day"), _REPORTER_KEY)


def start_report_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    reporters: int = 3,
) -> StreamingQuery:
    """Maintain one alert per chat, sender and UTC day with at least `reporters` distinct reporters.

    `alerted_at` is the time that threshold was reached; a late report may change it. The state
    store holds one row per reporter rather than a list per sender, which could grow without bound.
    """
    reports = (
        read_stream(spark, source, "messages", pace)
        .select("chat_id", "sender", inline("interactions.reports"))
        .select("chat_id", "sender", utc_date("ts").alias("day"), "reporter", "ts")
        .dropna()
        .groupBy(*_REPORTER_KEY)
        .agg(F.min("ts").alias("ts"), count("*").alias("reports"))
    )
    return start(
        reports,
        output,
        partial(_update_alerts, reporters=reporters),
        pace,
        mode="update",
    )


def _update_alerts(tables: Snapshot, reports: DataFrame, reporters: int) -> Changes:
    merged = updates = as_table(reports)
    if _REPORTERS.name in tables:
        existing = _REPORTERS.read(tables, updates.select(*_ALERT_KEY))
        merged = updates.unionByName(existing.join(updates, _REPORTER_KEY, "left_anti"))

    totals = merged.groupBy(*_ALERT_KEY).agg(
        count("*").alias("reporter_count"), F.sum("reports").alias("report_count")
    )
    # Spark's window group limit keeps only each key's first reporters per task before the shuffle.
    reporter_rank = row_number().over(Window.partitionBy(*_ALERT_KEY).orderBy("ts"))
    threshold_reports = merged.withColumn("turn", reporter_rank).filter(
        col("turn") == reporters
    )
    alerts = totals.join(
        threshold_reports.select(*_ALERT_KEY, col("ts").alias("alerted_at")), _ALERT_KEY
    )
    return ALERTS.upsert(tables, alerts) | _REPORTERS.upsert(tables, updates)
