"""Test that partition pruning, stored max IDs and archiving let a turn avoid full ledger scans."""

from pathlib import Path

import pytest

from tallyhouse import Changes, Snapshot, jobs
from tallyhouse.queries import AS_OF, economy, insights, streams
from tallyhouse.sources.history import read_round_entries, highest_id, read_full_ledger
from tallyhouse.sources.round_ranges import MAX_RANGES, WIDTH_SETTING
from tallyhouse.sources.schemas import ARCHIVE_TABLE
from tallyhouse.sources.snapshots import publish_once
from tests.support import (
    START_TIME,
    assert_same_rows,
    run_reference_query,
    get_operator_row_counts,
    create_state,
    values,
    write_tables,
)


def two_games(output_dir):
    """Write two games at checkpoint round 50, with round IDs up to 50 (SLOW) and 150 (FAST)."""
    games = [
        dict(game_id=game, country_id=1, resource_no=1) for game in ("SLOW", "FAST")
    ]
    rounds = [
        game
        | dict(
            round_id=100 * index + round_no,
            round_no=round_no,
            ended_at=START_TIME if round_no < 50 else None,
        )
        for index, game in enumerate(games)
        for round_no in (5, 10, 20, 25, 30, 35, 40, 45, 50)
    ]
    entry = dict(consumed=100, produced=0, debt=10, suspended=True, entry_kind="grant")

    def make_game_rows(**fields):
        return [game | fields for game in games]

    return write_tables(
        output_dir,
        games=make_game_rows(current_turn=49),
        countries=make_game_rows(
            status="ACTIVO", debt_counter=0, members=[], achievements=[]
        ),
        game_resources=make_game_rows(
            name="PBN", kind="pbn", production_limit=9000, base_output=0
        ),
        stock=make_game_rows(qty=20),
        rounds=rounds,
        ledger=[row | entry | dict(entry_id=1000 - row["round_id"]) for row in rounds],
    )


def corrupt_parquet_files(paths):
    """Make Parquet files unreadable, so that any job that opens one fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_bytes(b"destroyed for the test")


@pytest.fixture(scope="module")
def plain(tmp_path_factory):
    return two_games(tmp_path_factory.mktemp("two-games"))


@pytest.fixture
def only_rounds(spark, settings, plain, tmp_path):
    """Return a function that publishes both games with only the given ledger rounds readable."""

    def publish(*round_ids):
        settings(WIDTH_SETTING, 5)
        tables = Snapshot.open(spark, plain)
        state_dir = f"{tmp_path}/state"
        publish_once(
            spark, state_dir, {}, lambda: Changes({"ledger": tables["ledger"]}), tables
        )
        readable_partitions = {f"round_range={round_id // 5}" for round_id in round_ids}
        corrupt_parquet_files(
            file
            for file in Path(state_dir).rglob("part-*")
            if file.parent.name not in readable_partitions
        )
        return state_dir

    return publish


def test_settle_round_reads_one_checkpoint_per_game(
    spark, settings, only_rounds, tmp_path
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settled = jobs.settle_round(
        spark, only_rounds(40, 140), f"{tmp_path}/closed", AS_OF
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        settled["ledger"].collect()
    appended_df = spark.read.parquet(settled.tables["ledger"].paths[-1])
    assert values(appended_df, "entry_id", "game_id", "debt") == [
        (996, "FAST", 1995),
        (997, "SLOW", 1995),
    ]


def test_audit_round_reads_one_period_and_three_checkpoints(spark, plain, only_rounds):
    state_dir = only_rounds(30, 40, 45, 50, 130, 140, 145, 150)
    assert_same_rows(
        economy.audit_round(spark, state_dir), run_reference_query(plain, "audit_round")
    )


def test_duplicate_posting_checks_and_warnings_read_only_latest_rounds(
    spark, plain, only_rounds
):
    state_dir = only_rounds(50, 150)
    for query in (
        economy.post_building_output,
        economy.grant_pbn,
        economy.post_round_balances,
        economy.suspended_last_round,
    ):
        assert_same_rows(
            query(spark, state_dir), run_reference_query(plain, query.__name__)
        )


def test_open_round_reads_only_latest_round_of_selected_game(
    spark, only_rounds, tmp_path
):
    selected_games_dir = f"{tmp_path}/chosen"
    spark.createDataFrame([("SLOW",)], "game_id string").write.parquet(
        selected_games_dir
    )
    opened = jobs.open_round(
        spark, only_rounds(50), f"{tmp_path}/opened", AS_OF, selected_games_dir
    )
    columns = "game_id", "round_id", "suspended_count"
    assert values(opened["opened_rounds"], *columns) == [("SLOW", 151, 1)]


def test_appends_assign_consecutive_ids_without_reading_history(
    spark, only_rounds, tmp_path
):
    state_dir, entry_ids = only_rounds(), []
    for run, move_ids in enumerate([(1, 2), (2,), (3,)]):
        moves_dir = write_tables(
            tmp_path / f"moves-{run}", moves=[dict(move_id=i) for i in move_ids]
        )
        posted = jobs.post_player_moves(
            spark, state_dir, moves_dir, f"{tmp_path}/posted-{run}"
        )
        entry_ids += values(posted["outcomes"], "entry_id")
        state_dir = f"{tmp_path}/posted-{run}"
        corrupt_parquet_files(tmp_path.glob("*/data-*/ledger.parquet/*/part-*"))
    assert entry_ids == [(996,), (997,), (998,)]


def test_reads_unpartitioned_files_and_mixed_partition_widths_as_one_ledger(
    spark, settings, tmp_path
):
    round_ids = [None, -7, 0, 3, 3 + 4 * MAX_RANGES, 2**62]
    entries = [dict(game_id="G", round_id=round_id) for round_id in round_ids]
    state = Snapshot.open(spark, write_tables(tmp_path / "plain", ledger=entries))
    changes = Changes(append={"ledger": create_state(spark, ledger=entries)["ledger"]})
    for run, width in enumerate([4, 4, 1000]):
        settings(WIDTH_SETTING, width)
        state = publish_once(spark, f"{tmp_path}/{run}", {}, lambda: changes, state)
    assert values(state["ledger"], "round_id") == [
        (i,) for i in round_ids for _ in range(4)
    ]
    rounds_df = create_state(spark, rounds=[entries[1], entries[3]])["rounds"]
    assert (
        values(read_round_entries(state, rounds_df), "round_id")
        == [(-7,)] * 4 + [(3,)] * 4
    )


def test_unpartitioned_ledger_is_filtered_by_round_before_shuffle(
    spark, settings, tmp_path
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    entries = [
        dict(game_id=game, round_id=round_id)
        for game in ("A", "B", None)
        for round_id in range(500)
    ]
    state = Snapshot.open(spark, write_tables(tmp_path, ledger=entries))
    rounds = [("A", 7), ("A", 7), ("B", 499), (None, 8), ("B", None)]
    result_df = read_round_entries(
        state, spark.createDataFrame(rounds, "game_id string, round_id int")
    )
    assert (
        max(
            count
            for _, count in get_operator_row_counts(
                result_df, "Exchange", "shuffleRecordsWritten"
            )
        )
        <= 5
    )
    assert values(result_df, "game_id", "round_id") == [("A", 7), ("B", 499)]


@pytest.fixture(scope="module")
def archived(spark, rough, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("archived"))
    jobs.archive_ledger_history(spark, rough, output_dir)
    return output_dir


def test_repeated_archiving_neither_drops_nor_duplicates_entries(
    spark, rough, archived, tmp_path
):
    first = Snapshot.open(spark, archived)
    assert not first["ledger"].isEmpty() and not first[ARCHIVE_TABLE].isEmpty()
    for state in (
        first,
        jobs.archive_ledger_history(spark, archived, f"{tmp_path}/again"),
        jobs.archive_ledger_history(
            spark, rough, f"{tmp_path}/restored", archive=archived
        ),
    ):
        assert_same_rows(read_full_ledger(state), Snapshot.open(spark, rough)["ledger"])
        assert_same_rows(state["ledger"], first["ledger"])


@pytest.mark.parametrize(
    "query",
    [
        economy.settle_round,
        economy.audit_round,
        economy.open_round,
        economy.ledger_statement,
        economy.audit_pbn_quota,
        insights.country_standings,
        streams.stream_quota_monitor,
    ],
)
def test_query_results_are_unchanged_after_archiving(spark, rough, archived, query):
    assert_same_rows(query(spark, archived), run_reference_query(rough, query.__name__))


def test_archived_ids_are_not_reused(spark, plain, tmp_path):
    state = jobs.archive_ledger_history(spark, plain, str(tmp_path))
    assert (state.highest_id("ledger"), highest_id(state, "ledger")) == (970, 995)
    assert highest_id(dict(state), "ledger") == 995


def test_purge_deletes_archived_entries(spark, tmp_path):
    rounds = [
        dict(
            game_id=game,
            round_id=round_no,
            round_no=round_no,
            ended_at=ended_at,
            entry_id=round_no,
        )
        for game, ended_at in [("OVER", START_TIME), ("RUNNING", None)]
        for round_no in (1, 11)
    ]
    state_dir = write_tables(
        tmp_path / "state", games=rounds[::2], rounds=rounds, ledger=rounds
    )
    jobs.archive_ledger_history(spark, state_dir, f"{tmp_path}/archived")
    after = jobs.purge_finished_games(
        spark, f"{tmp_path}/archived", f"{tmp_path}/purged"
    )
    assert values(after["purged"], "game_id", "ledger_count") == [("OVER", 2)]
    assert values(after[ARCHIVE_TABLE], "game_id", "round_id") == [("RUNNING", 1)]
