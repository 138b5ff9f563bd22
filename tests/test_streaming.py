"""Streams produce the same tables regardless of batching, arrival order and restarts."""

import json
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.chat.fields import like_count, report_count
from tallyhouse.plans.skew import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING
from tallyhouse.queries.streams import stream_chat_counters
from tallyhouse.sources.snapshots import Changes, Snapshot, publish_once
from tallyhouse.streaming import (
    alerts,
    barters,
    counters,
    ingest,
    replies,
    runner,
    sessions,
)
from tallyhouse.streaming.runner import Pace, get_latest_snapshot
from tests.one_by_one import ReferenceState
from tests.support import (
    add_file_atomically,
    assert_same_rows,
    run_reference_query,
    timestamp_at_minute,
    read_tables,
    create_state,
    values,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
STREAMS = {
    "stream_chat_counters": ("messages", counters.start_chat_counters, "chat_counters"),
    "stream_chat_sessions": ("messages", sessions.start_chat_sessions, "sessions"),
    "stream_report_alerts": ("messages", alerts.start_report_alerts, "alerts"),
    "stream_proposal_replies": (
        "messages",
        replies.start_proposal_replies,
        replies.REPLIES_TABLE,
    ),
}


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Feed rows to a stream in random order over four micro-batches, injecting two failures.

    One failure occurs just before a batch is published, the other just after.
    """
    source_dir = str(tmp_path / "source")
    output_dir = str(tmp_path / "output")

    def fail_before_publish(*args):
        raise OSError("lost")

    def fail_after_publish(*args):
        publish_once(*args)
        raise OSError("lost")

    def run_stream(start_stream, table, rows, **kwargs):
        def process_available():
            query = start_stream(
                spark, source_dir, output=output_dir, pace=ONE_FILE_PER_BATCH, **kwargs
            )
            query.awaitTermination()

        rows = Random(0).sample(rows, len(rows))
        for batch_index, failing_publish in enumerate(
            [fail_after_publish, fail_before_publish]
        ):
            add_file_atomically(source_dir, table, rows[batch_index::4])
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(runner, "publish_once", failing_publish)
                process_available()
        add_file_atomically(source_dir, table, rows[2::4])
        add_file_atomically(source_dir, table, rows[3::4])
        process_available()
        return get_latest_snapshot(spark, output_dir)

    return run_stream


@pytest.mark.usefixtures("fine_slices")
@pytest.mark.parametrize("name", STREAMS)
def test_message_streams_match_sql(deliver, rough, name):
    source_table, start_stream, output_table = STREAMS[name]
    expected = run_reference_query(rough, name)
    assert expected
    assert_same_rows(
        deliver(start_stream, source_table, read_tables(rough)[source_table])[
            output_table
        ],
        expected,
    )


def test_quota_monitor_matches_sql(deliver, rough):
    entries = read_tables(rough)["ledger"]
    tables = deliver(counters.start_quota_monitor, "ledger", entries, state=rough)
    expected = run_reference_query(rough, "stream_quota_monitor")
    assert_same_rows(counters.QUOTA_MONITOR.read(tables).drop("round_range"), expected)


def test_message_ingest_keeps_or_quarantines_every_line(deliver, rough):
    lines = read_tables(rough)["dump_lines"]
    tables = deliver(ingest.start_message_ingest, "dump_lines", lines)
    expected = run_reference_query(rough, "stream_message_ingest")
    messages_df = ingest.MESSAGES.read(tables).select("*", like_count(), report_count())
    assert_same_rows(messages_df.select(*expected[0]), expected)
    input_count = sum(line["source"] == "messages" for line in lines)
    valid_count = sum(message["deliveries"] for message in expected)
    assert tables[ingest.QUARANTINE_TABLE].count() == input_count - valid_count


@pytest.mark.parametrize("task_rows", [DEFAULT_TASK_ROWS, 80])
def test_out_of_order_barters_are_settled_in_request_order(
    deliver, settings, rough, task_rows
):
    settings(TASK_ROWS_SETTING, task_rows)
    initial_tables = read_tables(rough)
    tables = deliver(
        barters.start_barter_settlement,
        "requests",
        initial_tables["requests"],
        state=rough,
    )
    reference = ReferenceState(initial_tables)
    outcomes = reference.apply("barter")
    expected_stock = [
        row | {"barter_count": reference.barter_counts[key]}
        for key, row in zip(reference.stock, reference.stock_rows())
    ]
    assert_same_rows(barters.STOCK.read(tables), expected_stock)
    assert values(barters.REJECTED.read(tables), "seq", "reject_code") == [
        (row["seq"], row["reject_code"]) for row in outcomes if "reject_code" in row
    ]


def run_batches(spark, base_dir, start_stream, *batches, **kwargs):
    for batch in batches:
        add_file_atomically(base_dir, "messages", batch)
        start_stream(
            spark, str(base_dir), f"{base_dir}/output", **kwargs
        ).awaitTermination()
    return get_latest_snapshot(spark, f"{base_dir}/output")


def make_private_message(minute, sender="ana", recipient="bo", kind="texto"):
    """Build a synthetic private message at the given minute offset."""
    return dict(
        message_id=f"{sender}-{minute}",
        chat_id="G",
        ts=timestamp_at_minute(minute),
        visibility="privado",
        sender=sender,
        recipient=recipient,
        content=dict(kind=kind),
    )


def test_late_message_merges_two_sessions(spark, tmp_path):
    first_batch = [
        make_private_message(0),
        make_private_message(60),
        make_private_message(91),
    ]
    tables = run_batches(
        spark,
        tmp_path,
        sessions.start_chat_sessions,
        first_batch,
        [make_private_message(30, "bo")],
    )
    sessions_df = sessions.SESSIONS.read(tables)
    assert values(
        sessions_df, "started_at", "ended_at", "message_count", "sender_count"
    ) == [
        (timestamp_at_minute(0), timestamp_at_minute(60), 3, 2),
        (timestamp_at_minute(91), timestamp_at_minute(91), 1, 1),
    ]


def test_upsert_moves_message_to_another_week_partition(spark, tmp_path):
    for line_id, day in [(2, 1), (3, 20), (1, 10)]:
        body = {
            "_id": {"$oid": "m"},
            "timestamp": {"$date": timestamp_at_minute(1440 * day).isoformat()},
        }
        line = dict(line_id=line_id, source="messages", body=json.dumps(body))
        add_file_atomically(tmp_path, "dump_lines", [line])
        ingest.start_message_ingest(
            spark, str(tmp_path), f"{tmp_path}/output"
        ).awaitTermination()
    messages_df = get_latest_snapshot(spark, f"{tmp_path}/output")["messages"]
    assert values(messages_df, "line_id", "ts", "deliveries") == [
        (3, timestamp_at_minute(1440 * 20), 3)
    ]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    source_dir = str(tmp_path)
    output_dir = f"{tmp_path}/output"
    add_file_atomically(source_dir, "messages", [make_private_message(0)])
    query = counters.start_chat_counters(
        spark, source_dir, output_dir, Pace(interval="1 second")
    )
    try:
        query.processAllAvailable()
        add_file_atomically(source_dir, "messages", [make_private_message(1)])
        query.processAllAvailable()
    finally:
        query.stop()
    counters_df = counters.CHAT_COUNTERS.read(get_latest_snapshot(spark, output_dir))
    assert values(counters_df, "total_messages") == [(2,)]


def test_stream_reads_base_and_appended_files_of_published_table(spark, tmp_path):
    add_file_atomically(tmp_path / "plain", "messages", [make_private_message(0)])
    changes = Changes(
        append={
            "messages": create_state(spark, messages=[make_private_message(1)])[
                "messages"
            ]
        }
    )
    base_snapshot = Snapshot.open(spark, f"{tmp_path}/plain")
    state_dir = f"{tmp_path}/state"
    publish_once(spark, state_dir, {}, lambda: changes, base_snapshot)
    assert values(stream_chat_counters(spark, state_dir), "total_messages") == [(2,)]


def test_counters_drop_messages_beyond_max_lateness(spark, tmp_path):
    batches = (
        [make_private_message(0)],
        [make_private_message(14400)],
        [make_private_message(14401)],
        [make_private_message(1)],
    )
    tables = run_batches(
        spark, tmp_path, counters.start_chat_counters, *batches, max_lateness="2 days"
    )
    assert values(counters.CHAT_COUNTERS.read(tables), "total_messages") == [(1,), (2,)]


def test_replies_are_joined_to_proposals_within_max_lateness(spark, tmp_path):
    proposal = make_private_message(0, kind="propuesta_comercio")
    batches = (
        [make_private_message(60, "bo", "ana"), make_private_message(61, "bo", "ana")],
        [proposal, make_private_message(14400)],
        [make_private_message(14401)],
    )
    late_reply_batch = [make_private_message(5, "bo", "ana")]
    next_proposal_batch = [make_private_message(14402, kind="propuesta_comercio")]
    tables = run_batches(
        spark,
        tmp_path,
        replies.start_proposal_replies,
        *batches,
        next_proposal_batch,
        late_reply_batch,
        max_lateness="2 days",
    )
    assert values(tables[replies.REPLIES_TABLE], "reply_id") == [("bo-60",)]
