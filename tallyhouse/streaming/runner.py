"""Streaming query runner that publishes one snapshot per micro-batch, exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import apply_recommended_settings
from tallyhouse.sources import files
from tallyhouse.sources.history import get_physical_tables
from tallyhouse.sources.snapshots import Changes, Snapshot, is_published, publish_once

BatchHandler = Callable[[Snapshot, DataFrame], Changes]
"""A function that takes the previous snapshot and a micro-batch and returns the changes to publish."""


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as "1 minute". If unset, the query
            processes the available files and stops.
        files_per_batch: Maximum number of files per micro-batch, so that a backlog is processed
            incrementally.
    """

    interval: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = Pace()


def read_stream(spark: SparkSession, folder: str, table: str, pace: Pace) -> DataFrame:
    """Read a table in `folder` as a file stream, using the table's declared schema."""
    snapshot = Snapshot.open(apply_recommended_settings(spark), folder)
    metadata = snapshot.tables[table]
    paths = [
        path
        for name in get_physical_tables(snapshot, table)
        for path in snapshot.tables[name].paths
    ]
    # A file stream accepts only one path, so use a glob to cover individual files and multiple folders.
    root = commonprefix(paths).rpartition("/")[0] + "/"
    path_glob = root + "{" + ",".join(path.removeprefix(root) for path in paths) + "}"
    reader = spark.readStream.option("maxFilesPerTrigger", pace.files_per_batch)
    is_range_partitioned = bool(metadata.range_widths)
    return reader.schema(metadata.schema).parquet(
        path_glob, recursiveFileLookup=is_range_partitioned
    )


def start(
    stream_df: DataFrame,
    output: str,
    step: BatchHandler,
    pace: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that publishes the changes `step` returns for each micro-batch.

    Publishing is idempotent. A batch replayed after a restart is skipped if its snapshot is already
    published, and otherwise recomputed from the previous snapshot, so no rows are lost or duplicated.
    """
    spark = stream_df.sparkSession

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder = _batch_folder(output, batch_id)
        if is_published(spark, folder):
            # Stateful operators only update their state if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        snapshot = Snapshot(batch_df.sparkSession, {})
        if batch_id:
            snapshot = Snapshot.open(
                batch_df.sparkSession, _batch_folder(output, batch_id - 1)
            )
        publish_once(
            spark,
            folder,
            {"batch": batch_id},
            lambda: step(snapshot, batch_df),
            snapshot,
        )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(publish_batch)
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )


def get_latest_snapshot(spark: SparkSession, output: str) -> Snapshot:
    """Return the snapshot published by the stream's latest completed micro-batch."""
    for name in reversed(files.list_names(spark, f"{output}/batches")):
        if is_published(spark, f"{output}/batches/{name}"):
            return Snapshot.open(spark, f"{output}/batches/{name}")
    raise FileNotFoundError(f"No micro-batch has finished in {output}")


def _batch_folder(output: str, batch_id: int) -> str:
    return f"{output}/batches/{batch_id:012d}"
