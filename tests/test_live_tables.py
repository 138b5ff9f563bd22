"""Test that a micro-batch reads and rewrites only the affected partitions."""

import pytest

from tallyhouse.sources.snapshots import Snapshot, publish_once
from tallyhouse.streaming.live_tables import LiveTable, by_range
from tests.support import values

TABLE = LiveTable("totals", by_range("day", 10), ["id"])


@pytest.fixture
def upsert(spark, tmp_path):
    """Return a function that upserts a batch into the latest snapshot and publishes the result."""
    snapshots = [Snapshot(spark, {})]

    def publish_batch(rows, old_keys=()):
        rows = spark.createDataFrame(rows, "id bigint, day bigint, total bigint")
        old_keys = spark.createDataFrame(old_keys, "id bigint, day bigint")
        changes = TABLE.upsert(snapshots[-1], rows, old_keys)
        batch_dir = f"{tmp_path}/{len(snapshots):03d}"
        snapshots.append(
            publish_once(spark, batch_dir, {}, lambda: changes, snapshots[-1])
        )
        return snapshots[-1]

    return publish_batch


def get_batch_ids_by_partition(paths):
    """Map each partition in the given directory or file paths to the batch ID that wrote it."""
    partition_paths = [path for path in paths if "/part=" in path]
    return {
        int(p.split("/part=")[1].split("/")[0]): int(p.split("/data-")[0][-3:])
        for p in partition_paths
    }


def test_batch_reads_and_rewrites_only_affected_partition(spark, upsert):
    upsert([(number, number, 0) for number in range(30)])
    upsert([(12, 12, 1)], old_keys=[(13, 13)])
    snapshot = upsert([(12, 12, 2)])
    paths = snapshot.tables["totals"].paths
    assert len(paths) == 3 and get_batch_ids_by_partition(paths) == {0: 1, 1: 3, 2: 1}

    result_df = TABLE.read(snapshot, spark.range(11, 14).toDF("day"))
    assert values(result_df, "id", "total") == [(11, 0), (12, 2)]
    assert get_batch_ids_by_partition(result_df.inputFiles()) == {1: 3}
    assert TABLE.read(snapshot).count() == spark.read.parquet(*paths).count() == 29
    assert TABLE.read_onwards(snapshot, spark.range(19, 25).toDF("day")).count() == 19
    assert TABLE.read(snapshot, spark.range(99, 100).toDF("day")).isEmpty()


def test_upsert_moves_row_and_drops_empty_partition(upsert):
    upsert([(1, 5, 0)])
    snapshot = upsert([(1, 25, 7)], old_keys=[(1, 5)])
    assert values(TABLE.read(snapshot), "id", "day", "total") == [(1, 25, 7)]
    assert get_batch_ids_by_partition(snapshot.tables["totals"].paths) == {2: 2}


def test_empty_batch_is_noop(upsert):
    assert TABLE.read(upsert([])).isEmpty()
    assert (
        upsert([(1, 1, 1)]).tables["totals"].paths == upsert([]).tables["totals"].paths
    )
