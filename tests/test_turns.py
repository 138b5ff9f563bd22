"""Tests for posting player moves and advancing a subset of games."""

from decimal import Decimal

import pytest

from tallyhouse import Snapshot, jobs
from tallyhouse.operators.economy.ledger import OVERPRODUCTION_NOTE
from tallyhouse.queries import AS_OF, economy
from tests.support import assert_same_rows, read_tables, values, write_tables


def food(game_id="G", **overrides):
    return dict(game_id=game_id, country_id=1, resource_no=1) | overrides


@pytest.fixture(scope="module")
def state(tmp_path_factory):
    """Write two similar games in an open checkpoint round, each with one country holding food."""

    def make_rows_per_game(**fields):
        return [food(game, **fields) for game in "GH"]

    return write_tables(
        tmp_path_factory.mktemp("two-games"),
        games=make_rows_per_game(current_turn=9),
        countries=make_rows_per_game(
            status="ACTIVO", debt_counter=0, city_blocks=5, members=[], achievements=[]
        ),
        game_resources=make_rows_per_game(
            name="Alimentos", kind="consumo", production_limit=100, base_output=7
        ),
        stock=make_rows_per_game(qty=20),
        rounds=make_rows_per_game(round_id=4, round_no=10),
        ledger=[food(entry_id=40, round_id=4, consumed=1000, produced=0, debt=0)],
    )


def test_moves_are_flagged_deduplicated_and_included_in_round_audit(
    spark, state, tmp_path
):
    moves = [
        food(move_id=2, round_id=4, produced=101, note="Cosecha."),
        *[food(move_id=1, consumed=3000, produced=100, round_id=4)] * 2,
        food(move_id=3, resource_no=2, round_id=5),
        food(move_id=4, round_id=5),
        food(move_id=5, consumed=9, suspended=True, reduced=True),
    ]
    first_batch_dir = write_tables(tmp_path / "moves", moves=moves)
    first_result = jobs.post_player_moves(
        spark, state, first_batch_dir, f"{tmp_path}/first"
    )
    assert values(first_result["outcomes"], "move_id", "reject_code", "entry_id") == [
        (1, None, 41),
        (2, None, 42),
        (3, "NO_STOCK_ROW", None),
        (4, "UNKNOWN_ROUND", None),
        (5, None, 43),
    ]

    late_move = food(move_id=6, round_id=4, consumed=998)
    second_batch_dir = write_tables(tmp_path / "again", moves=[*moves, late_move])
    second_result = jobs.post_player_moves(
        spark, f"{tmp_path}/first", second_batch_dir, f"{tmp_path}/second"
    )
    play_entries_df = second_result["ledger"].filter("entry_kind = 'play'")
    assert values(
        play_entries_df, "entry_id", "round_id", "consumed", "suspended", "note"
    ) == [
        (41, 4, 3000, False, None),
        (42, 4, 0, True, "Cosecha." + OVERPRODUCTION_NOTE),
        (43, None, 9, True, None),
        (44, 4, 998, None, None),
    ]
    assert values(play_entries_df.filter("reduced"), "entry_id") == [(43,)]
    audit_result = jobs.audit_round(
        spark, f"{tmp_path}/second", f"{tmp_path}/closed", AS_OF
    )
    assert values(audit_result["posted_entries"], "game_id", "debt") == [
        ("G", 3),
        ("H", 7500),
    ]


@pytest.mark.parametrize("close_from", ["ledger", "stock"])
def test_only_selected_games_advance(spark, state, tmp_path, close_from):
    selected_games_dir = f"{tmp_path}/chosen"
    spark.createDataFrame(
        [("H",), ("H",), ("unknown",)], "game_id string"
    ).write.parquet(selected_games_dir)
    after = jobs.run_turn_cycle(
        spark,
        state,
        state,
        f"{tmp_path}/turn",
        AS_OF,
        close_from,
        games=selected_games_dir,
    )
    assert values(after["games"], "game_id", "current_turn") == [("G", 9), ("H", 10)]
    assert values(after["rounds"], "game_id", "round_no", "ended_at") == [
        ("G", 10, None),
        ("H", 10, AS_OF),
        ("H", 11, None),
    ]
    before = Snapshot.open(spark, state)
    for name in ("stock", "ledger", "countries"):
        assert_same_rows(
            *(tables[name].filter("game_id = 'G'") for tables in (after, before))
        )


def test_reposted_moves_match_sequential_reference(spark, rough):
    tables = read_tables(rough)
    stock_keys = {
        (row["game_id"], row["country_id"], row["resource_no"])
        for row in tables["stock"]
    }
    round_keys = {(row["game_id"], row["round_id"]) for row in tables["rounds"]}
    resources_by_key = {
        (row["game_id"], row["resource_no"]): row for row in tables["game_resources"]
    }
    play_entries = (
        row for row in tables["ledger"] if row["entry_kind"] in ("play", None)
    )
    moves = {row["entry_id"]: row for row in play_entries}
    entry_id = max(
        row["entry_id"] for row in tables["ledger"] if row["entry_id"] not in moves
    )
    expected = []
    for move_id, move in sorted(moves.items()):
        balance_key = move["game_id"], move["country_id"], move["resource_no"]
        round_key = (move["game_id"], move["round_id"])
        suspended = move["suspended"]
        note = move["note"]
        if None not in balance_key and balance_key not in stock_keys:
            expected.append((move_id, "NO_STOCK_ROW", *[None] * 5))
        elif None not in round_key and round_key not in round_keys:
            expected.append((move_id, "UNKNOWN_ROUND", *[None] * 5))
        else:
            if (
                move["produced"] > 0
                and balance_key in stock_keys
                and balance_key[::2] in resources_by_key
            ):
                exceeds_limit = (
                    move["produced"]
                    > resources_by_key[balance_key[::2]]["production_limit"]
                )
                suspended = exceeds_limit or bool(suspended)
                note = (note or "") + OVERPRODUCTION_NOTE if exceeds_limit else note
            entry_id += 1
            amounts = move["consumed"], move["produced"]
            expected.append((move_id, None, entry_id, *amounts, suspended, note))
    posted_df = economy.post_player_moves(spark, rough)
    assert values(posted_df, *posted_df.columns) == expected


@pytest.fixture(scope="module")
def uneven(tmp_path_factory):
    """Write three games: READY (all players moved), WAITING (no move this round), OVER (ended)."""

    def make_rows_per_game(**fields):
        return [food(game, **fields) for game in ("OVER", "READY", "WAITING")]

    country = dict(status="ACTIVO", debt_counter=0, city_blocks=5, achievements=[])
    entry = dict(consumed=1, produced=0, debt=0, suspended=True)
    return write_tables(
        tmp_path_factory.mktemp("uneven"),
        games=make_rows_per_game(current_turn=9),
        countries=make_rows_per_game(**country, members=[dict(alias="ana")])
        + make_rows_per_game(**country, country_id=2, members=[]),
        game_resources=make_rows_per_game(
            name="Alimentos", kind="consumo", production_limit=100, base_output=7
        ),
        stock=make_rows_per_game(qty=20),
        rounds=[food("OVER", round_id=7, round_no=3, ended_at=AS_OF)]
        + make_rows_per_game(round_id=4, round_no=10)[1:],
        ledger=[
            food("READY", entry_id=1, round_id=4, **entry),
            food("WAITING", entry_id=2, round_id=3, **entry),
            food("WAITING", entry_id=3, round_id=4, entry_kind="grant", **entry),
        ],
    )


def test_retry_after_failure_advances_ready_games_exactly_once(
    spark, uneven, tmp_path, monkeypatch
):
    def fail_open_round(*args):
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(jobs.economy, "open_round", fail_open_round)
        jobs.advance_ready_games(spark, uneven, str(tmp_path), AS_OF)
    with pytest.raises(FileNotFoundError):
        Snapshot.open(spark, str(tmp_path))

    after = jobs.advance_ready_games(spark, uneven, str(tmp_path), AS_OF)
    assert values(after["progress"], *after["progress"].columns) == [
        ("OVER", None, False, None, None),
        ("READY", 0, True, 8, 11),
        ("WAITING", 1, False, None, None),
    ]
    assert values(after["ledger"].filter("entry_id > 3"), "entry_id", "game_id") == [
        (4, "READY")
    ]
    assert values(after["suspension_warnings"], "game_id") == [("READY",)]
    before = Snapshot.open(spark, uneven)
    for name in ("games", "rounds", "stock", "ledger", "countries"):
        assert_same_rows(
            *(tables[name].filter("game_id != 'READY'") for tables in (after, before))
        )


def test_selected_games_advance_without_waiting_unless_ended(spark, uneven, tmp_path):
    selected_games_dir = f"{tmp_path}/chosen"
    output_dir = f"{tmp_path}/output"
    spark.createDataFrame([("OVER",), ("WAITING",)], "game_id string").write.parquet(
        selected_games_dir
    )
    after = jobs.advance_ready_games(
        spark, uneven, output_dir, AS_OF, "ledger", games=selected_games_dir
    )
    assert values(
        after["rounds"].filter("ended_at IS NULL"), "game_id", "round_no"
    ) == [
        ("READY", 10),
        ("WAITING", 11),
    ]
    assert set(values(after["ledger"].filter("entry_kind = 'audit'"), "game_id")) == {
        ("WAITING",)
    }


def test_stock_without_country_receives_grant_but_no_quota_charge(spark, tmp_path):
    state_dir = write_tables(
        tmp_path / "state",
        game_resources=[food(kind="pbn", production_limit=4000)],
        stock=[food(qty=5000)],
        rounds=[food(round_id=1, round_no=10)],
    )
    audit_result = jobs.audit_round(spark, state_dir, f"{tmp_path}/closed", AS_OF)
    assert values(audit_result["ledger"], "entry_id", "entry_kind", "suspended") == [
        (1, "grant", True)
    ]
    assert values(audit_result["stock"], "qty") == [(12000,)]


def test_open_round_warns_about_previous_round_suspensions(spark, tmp_path):
    entries = [(1, 1, True), (2, 2, True), (2, 2, True), (2, 3, False), (2, 4, None)]
    state_dir = write_tables(
        tmp_path / "state",
        games=[food()],
        rounds=[food(round_id=round_no, round_no=round_no) for round_no in (1, 2)],
        ledger=[
            food(round_id=round_id, resource_no=resource_no, suspended=suspended)
            for round_id, resource_no, suspended in entries
        ],
    )
    warnings_df = jobs.open_round(spark, state_dir, f"{tmp_path}/opened", AS_OF)[
        "suspension_warnings"
    ]
    assert values(warnings_df, "round_id", "resource_no", "entry_count") == [(2, 2, 2)]


def test_upsert_stock_applies_trade_legs_rounding_half_away_from_zero(spark, tmp_path):
    def make_leg(resource_no, qty, direction):
        return dict(
            side="origin",
            resource_no=resource_no,
            qty=Decimal(qty),
            direction=direction,
        )

    legs = [
        make_leg(1, "2.5", "ENVIO"),
        make_leg(1, "0.5", "RECEPCION"),
        make_leg(3, "1", "RECEPCION"),
    ]
    legs += [
        make_leg(2, "40.5", "RECEPCION"),
        make_leg(2, "0.5", "ENVIO"),
        make_leg(2, "1.5", "ENVIO"),
    ]
    state_dir = write_tables(
        tmp_path / "state",
        countries=[food()],
        game_resources=[food(resource_no=2, production_limit=10)],
        stock=[food(qty=1), food(resource_no=9, qty=5)],
        trades=[dict(trade_id=1, game_id="G", origin_id=1, legs=legs)],
    )
    upsert_result = jobs.upsert_stock(spark, state_dir, f"{tmp_path}/merged")
    assert values(upsert_result["stock"], "resource_no", "qty") == [
        (1, -2),
        (2, 29),
        (9, 5),
    ]
