"""Test job outputs, failure recovery, idempotency and chaining."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tallyhouse import Changes, Snapshot, cli, jobs
from tallyhouse.plans import scratch
from tallyhouse.queries import AS_OF
from tallyhouse.sources.snapshots import publish_once
from tests.support import assert_same_rows, collect_rows, run_reference_query, values


def test_publish_is_atomic_and_idempotent(spark, rough, tmp_path):
    base = Snapshot.open(spark, rough)
    output_dir = str(tmp_path)
    new_rounds_df = base["rounds"].withColumn("round_id", -col("round_id"))
    failing_df = base["stock"].withColumn("qty", raise_error("lost").cast("bigint"))
    changes = Changes(append={"rounds": new_rounds_df})
    with pytest.raises(PySparkException):
        publish_once(
            spark,
            output_dir,
            {},
            lambda: changes | Changes({"stock": failing_df}),
            base,
        )
    with pytest.raises(FileNotFoundError):
        Snapshot.open(spark, output_dir)

    publish_once(spark, output_dir, {}, lambda: changes, base)
    rerun = publish_once(
        spark, output_dir, {}, lambda: pytest.fail("computed twice"), base
    )
    assert rerun["rounds"].count() == 2 * base["rounds"].count()
    assert rerun.tables["ledger"] == base.tables["ledger"]


def test_job_rejects_output_directory_of_another_run(spark, rough, tmp_path):
    jobs.open_round(spark, rough, str(tmp_path), AS_OF)
    with pytest.raises(FileExistsError):
        jobs.open_round(spark, rough, str(tmp_path), AS_OF.replace(year=2026))


def test_job_rejects_input_directory_as_output(spark, rough):
    with pytest.raises(FileExistsError):
        jobs.open_round(spark, rough, rough, AS_OF)


def test_compaction_preserves_rows_in_self_contained_snapshot(spark, rough, tmp_path):
    opened = jobs.open_round(spark, rough, str(tmp_path / "opened"), AS_OF)
    compacted = jobs.compact_state(
        spark, str(tmp_path / "opened"), str(tmp_path / "compact")
    )
    assert set(compacted) == set(Snapshot.open(spark, rough))
    for name, table in compacted.tables.items():
        assert len(table.paths) == 1 and str(tmp_path / "compact") in table.paths[0]
        assert_same_rows(compacted[name], opened[name])


def test_scratch_path_uses_configured_checkpoint_directory(spark):
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in scratch.new_scratch_path(
        spark, "test"
    )


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(cluster_session, "test")


@pytest.mark.parametrize(
    "job, arguments, tables",
    [
        (
            jobs.process_request_log,
            ["requests", "as_of"],
            ["stock", "trades", "request_log"],
        ),
        (jobs.settle_round, ["as_of"], ["stock", "ledger", "countries", "games"]),
        (jobs.audit_round, ["as_of"], ["stock", "ledger", "countries", "games"]),
        (jobs.expel_defaulters, [], ["ledger", "countries"]),
        (jobs.merge_message_export, ["export"], ["messages"]),
    ],
)
def test_job_is_idempotent_on_its_own_output(
    spark, sample, tmp_path, job, arguments, tables
):
    job_kwargs = {name: AS_OF if name == "as_of" else sample for name in arguments}
    first = job(spark, sample, output=str(tmp_path / "first"), **job_kwargs)
    second = job(
        spark, str(tmp_path / "first"), output=str(tmp_path / "second"), **job_kwargs
    )
    assert (
        not first[tables[0]]
        .exceptAll(Snapshot.open(spark, sample)[tables[0]])
        .isEmpty()
    )
    for name in tables:
        assert_same_rows(second[name], first[name])


@pytest.mark.parametrize("close_from", ["ledger", "stock"])
def test_turn_cycle_resumes_from_failed_stage(
    spark, rough, tmp_path, monkeypatch, close_from
):
    def raise_os_error(*args, **kwargs):
        raise OSError("lost")

    job_args = spark, rough, rough, str(tmp_path), AS_OF, close_from
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(jobs.economy.calendar, "suspended_last_round", raise_os_error)
        jobs.run_turn_cycle(*job_args)
    with pytest.raises(FileNotFoundError):
        Snapshot.open(spark, str(tmp_path))

    before = Snapshot.open(spark, rough)
    after = jobs.run_turn_cycle(*job_args)
    assert len(list(tmp_path.glob("[12]-*/data-*"))) == 2
    [totals] = collect_rows(
        after["turn_summary"].withColumn("new_rounds", lit(1)).groupBy().sum()
    )
    for table, key, count_column in [
        ("buildings", ["building_id"], "new_buildings"),
        ("trades", ["trade_id"], "new_trades"),
        ("ledger", ["entry_id"], "posted_entries"),
        ("rounds", ["game_id", "round_id"], "new_rounds"),
    ]:
        expected = before[table].count() + totals[f"sum({count_column})"]
        assert (
            after[table].count()
            == after[table].select(key).distinct().count()
            == expected
        )
    assert "outcomes" not in after


@pytest.mark.parametrize(
    "purge", [jobs.purge_finished_games, jobs.purge_eliminated_countries]
)
def test_purge_report_matches_deleted_row_counts(spark, sample, tmp_path, purge):
    before = Snapshot.open(spark, sample)
    after = purge(spark, sample, str(tmp_path))
    [totals] = collect_rows(after["purged"].groupBy().sum())
    assert totals["sum(ledger_count)"] > 0
    for table, prefix in [
        ("ledger", "ledger"),
        ("stock", "stock"),
        ("buildings", "building"),
    ]:
        assert (
            before[table].count() - after[table].count()
            == totals[f"sum({prefix}_count)"]
        )
        assert after[table].exceptAll(before[table]).isEmpty()
    assert (
        after["stock"]
        .join(after["countries"], ["game_id", "country_id"], "anti")
        .isEmpty()
    )


@pytest.mark.usefixtures("fine_slices")
def test_stored_timeline_is_sorted_across_files(spark, settings, sample, tmp_path):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    jobs.store_chat_timeline(spark, sample, str(tmp_path))
    part_files = sorted(Path(tmp_path).glob("data-*/timeline.parquet/part-*"))
    rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    sort_keys = [(row["chat_id"], row["position"]) for row in rows]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)


def test_cli_runs_jobs_streams_and_queries(spark, rough, tmp_path):
    def run_cli(command, **options):
        output_dir = str(tmp_path / command)
        cli.main(
            [
                command,
                f"--output={output_dir}",
                *(f"--{k}={v}" for k, v in options.items()),
            ]
        )
        return output_dir

    opened_dir = run_cli(
        "open-round", state=rough, **{"as-of": "2025-07-01T02:00+02:00"}
    )
    assert set(
        values(Snapshot.open(spark, opened_dir)["opened_rounds"], "started_at")
    ) == {(AS_OF,)}
    medals_dir = run_cli("query", name="player_medals", tables=opened_dir)
    assert_same_rows(
        spark.read.parquet(medals_dir), run_reference_query(rough, "player_medals")
    )
    lenient_dir = run_cli("expel-defaulters", state=rough, rules='{"strikes": 99}')
    assert Snapshot.open(spark, lenient_dir)["expulsions"].isEmpty()
    assert Path(run_cli("start-chat-counters", source=rough), "batches").is_dir()
