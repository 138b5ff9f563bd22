"""Tests for archive restores and cascading deletes, using a small synthetic dump."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from tallyhouse import Snapshot, jobs
from tallyhouse.operators.economy.achievements import player_medals
from tallyhouse.queries import AS_OF, loads
from tallyhouse.sources.dump_schema import CASCADES, TABLES
from tests.support import add_file_atomically, values, write_tables

GAME_KEY = dict(game_id="G")


def balance(country_id, resource_no, **overrides):
    return GAME_KEY | dict(country_id=country_id, resource_no=resource_no) | overrides


def country(game_id, country_id):
    attributes = dict(
        debt_counter=0, status="ACTIVO", name="País", capital=str(country_id)
    )
    return dict(game_id=game_id, country_id=country_id) | attributes


DUMP = dict(
    users=[
        dict(alias=alias, name=alias, email=alias, nationality="UY") for alias in "abc"
    ],
    players=[dict(alias=alias) for alias in "abc"],
    admins=[dict(alias="a")],
    games=[dict(game_id=game, name=game) for game in "GH"],
    countries=[country("G", 1), country("G", 2), country("H", 1)],
    memberships=[
        dict(alias=a, game_id=game, country_id=1) for a, game in ("aG", "aH", "bG")
    ],
    achievements=[
        country("H", 1)
        | dict(achievement_no=1, description="x", completed_at="2025-01-01")
    ],
    catalog=[
        dict(game_id=game, resource_no=number, name="Sal", production_limit=100)
        for game, number in (("G", 1), ("G", 2), ("G", 3), ("H", 1))
    ],
    stock=[
        *(balance(owner, number, qty=50) for owner in (1, 2) for number in (1, 2, 3)),
        balance(1, 1, game_id="H"),
    ],
    rounds=[
        dict(game_id=g, round_id=n, round_no=n)
        for g, n in (("G", 1), ("G", 2), ("H", 1))
    ],
    ledger=[
        balance(1, 3, entry_id=1, round_id=1),
        balance(1, 1, entry_id=2, round_id=2),
        balance(1, None, entry_id=3, round_id=1),
        balance(1, 1, entry_id=4, round_id=1, game_id="H"),
    ],
    transports=[dict(transport_id=1, kind="tren", capacity=500)],
    trades=[
        GAME_KEY | dict(trade_id=n, origin_id=1, destination_id=2, transport_id=1)
        for n in (1, 2)
    ],
    trade_legs=[
        balance(2, 1, trade_id=1, qty=4, direction="ENVIO"),
        balance(1, 1, trade_id=1, qty=4, direction="RECEPCION"),
        balance(2, 2, trade_id=1, qty=7, direction="RECEPCION"),
        balance(1, 2, trade_id=1, qty=7, direction="ENVIO"),
        balance(1, 1, trade_id=2, qty=10**16, direction="ENVIO"),
    ],
    building_types=[
        dict(type_id=1, name="Mina", description="x", category="produccion")
    ],
    buildings=[
        dict(building_id=n, game_id=game, country_id=1, type_id=1)
        for n, game in enumerate("GH", 1)
    ],
    initial_costs=[
        balance(1, 1, building_id=1, qty=5),
        balance(2, 1, building_id=1, qty=6),
    ],
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive")
    bodies = [
        (source, json.dumps(row)) for source, rows in DUMP.items() for row in rows
    ]
    lines = [
        dict(line_id=n, source=source, body=body)
        for n, (source, body) in enumerate(bodies)
    ]
    add_file_atomically(path, "dump_lines", lines)
    jobs.restore_archived_games(spark, str(path), f"{path}/restored", AS_OF)
    assert Snapshot.open(spark, f"{path}/restored/1-tables")["quarantine"].isEmpty()
    return f"{path}/restored"


def test_restores_legs_in_barter_order_and_quarantines_oversized_quantity(
    spark, folder
):
    restored = Snapshot.open(spark, folder)
    legs_df = restored["trades"].select("trade_id", "legs.side", "legs.resource_no")
    assert values(legs_df, *legs_df.columns) == [
        (1, ["origin", "destination", "destination", "origin"], [2, 2, 1, 1]),
        (2, [], []),
    ]
    assert values(restored["quarantine"], "trade_id", "qty") == [(2, 10**16)]


def test_restored_tables_satisfy_key_constraints(spark, folder):
    restored = Snapshot.open(spark, folder)
    asset_types = values(restored["asset_types"], "type_id", "family")
    assert asset_types == [(1, "building"), (2, "transport")]
    assert values(restored["trades"], "transport_id") == [(2,), (2,)]
    costs_df = restored["buildings"].selectExpr("inline(initial_costs)")
    assert values(costs_df, "resource_no", "qty") == [(1, 11)]


def test_turn_cycle_runs_on_restored_snapshot(spark, folder, tmp_path):
    barter_terms = dict(
        give_resource_no=1, give_qty=Decimal(9), take_resource_no=2, take_qty=Decimal(1)
    )
    barter_request = GAME_KEY | dict(
        seq=1, kind="barter", country_id=1, destination_id=2, transport_id=2
    )
    build_request = GAME_KEY | dict(seq=2, kind="build", country_id=2, type_id=1)
    requests_dir = write_tables(
        tmp_path / "requests", requests=[barter_request | barter_terms, build_request]
    )
    result = jobs.run_turn_cycle(spark, folder, requests_dir, f"{tmp_path}/turn", AS_OF)
    stock_df = result["stock"].filter("game_id = 'G' AND resource_no = 1")
    assert values(stock_df, "country_id", "qty") == [(1, 41), (2, 48)]
    assert values(result["turn_summary"], "game_id", "opened_round_no") == [
        ("G", 3),
        ("H", 2),
    ]


def test_player_without_country_has_no_medals(spark, folder):
    players_df = Snapshot.open(spark, f"{folder}/1-tables")["players"]
    medals_df = player_medals(Snapshot.open(spark, folder)["countries"], players_df)
    assert values(medals_df, "alias", "medals") == [("a", 1), ("b", 0), ("c", 0)]


def test_thirteen_foreign_keys_cascade():
    assert (
        sum(column in TABLES[t].parents for t in CASCADES for column in CASCADES[t])
        == 13
    )


COST_KEY_COLUMNS = "initial_costs.building_id,initial_costs.resource_no"
TRADE_KEY_COLUMNS = (
    "trade_legs.resource_no,trades.destination_id,trades.game_id,trades.origin_id"
)
GAME_SCOPED_TABLES = (
    "games countries memberships achievements catalog stock rounds ledger buildings"
)


@pytest.mark.parametrize(
    "table, verdicts, lost",
    [
        (
            "users",
            [("a", "DELETED", None, 5), ("z", "NOT_FOUND", None, 0)],
            dict(users=1, players=1, admins=1, memberships=2),
        ),
        (
            "games",
            [
                ("G", "REFUSED", f"{COST_KEY_COLUMNS},{TRADE_KEY_COLUMNS}", 0),
                ("H", "DELETED", None, 9),
            ],
            dict.fromkeys(GAME_SCOPED_TABLES.split(), 1),
        ),
        (
            "catalog",
            [
                (2, "G", "REFUSED", "trade_legs.resource_no", 0),
                (3, "G", "DELETED", None, 4),
            ],
            dict(catalog=1, stock=2, ledger=1),
        ),
        ("rounds", [(1, "G", "DELETED", None, 3)], dict(rounds=1, ledger=2)),
        ("countries", [(1, "H", "REFUSED", "memberships.country_id", 0)], {}),
    ],
)
def test_delete_cascades_or_is_rejected(spark, folder, tmp_path, table, verdicts, lost):
    primary_key = TABLES[table].primary_key
    tables_dir = f"{folder}/1-tables"
    keys_df = spark.createDataFrame(
        [outcome[: len(primary_key)] for outcome in verdicts] * 2, primary_key
    )
    keys_df.write.parquet(f"{tmp_path}/keys")
    result = jobs.cascade_delete(
        spark, tables_dir, table, f"{tmp_path}/keys", f"{tmp_path}/after"
    )
    assert values(result["deletions"], *result["deletions"].columns) == verdicts
    deleted_counts = {name: len(DUMP[name]) - result[name].count() for name in DUMP}
    assert {name: count for name, count in deleted_counts.items() if count} == lost


def test_obsolete_rows_in_six_tables_are_evaluated_independently(spark, tmp_path):
    overrides = {
        ("users", 0): dict(registered_at="2025-03-31 23:59:59"),
        ("users", 1): dict(registered_at="2025-04-01"),
        ("games", 1): dict(created_at="2025-03-01"),
        ("rounds", 0): dict(started_at="2025-05-01", ended_at="2025-05-31"),
        ("trades", 1): dict(traded_at="2025-05-31"),
        ("trades", 0): dict(carrier_id=2),
        ("countries", 1): dict(status="ELIMINADO"),
        ("countries", 2): dict(status="ELIMINADO"),
        ("catalog", 0): dict(base_output=5),
        ("catalog", 3): dict(base_output=5),
    }
    row_keys = [(source, n) for source, rows in DUMP.items() for n in range(len(rows))]
    lines = [
        dict(
            line_id=line_id,
            source=name,
            body=json.dumps(DUMP[name][n] | overrides.get((name, n), {})),
        )
        for line_id, (name, n) in enumerate(row_keys + row_keys[:1])
    ]
    add_file_atomically(tmp_path, "dump_lines", lines)
    rows = loads.cascade_delete(spark, str(tmp_path)).collect()
    assert sorted(row.line_id for row in rows) == list(range(len(row_keys)))
    assert {
        row_keys[row.line_id]: row[2:] for row in rows if row[2:5] != (None,) * 3
    } == {
        ("users", 0): ("DELETED", 5, 0, True),
        ("games", 1): ("DELETED", 9, 0, True),
        ("rounds", 0): ("DELETED", 3, 0, True),
        ("trades", 1): ("REFUSED", 1, 1, False),
        ("countries", 1): ("REFUSED", 4, 5, False),
        ("countries", 2): ("REFUSED", 5, 1, True),
        ("catalog", 1): ("REFUSED", 3, 2, False),
        ("catalog", 2): ("DELETED", 4, 0, True),
    }
    assert Counter(row.source for row in rows if row.removed) == Counter(
        GAME_SCOPED_TABLES.split()
    ) + Counter(
        users=1,
        players=1,
        admins=1,
        memberships=1,
        rounds=1,
        ledger=2,
        catalog=1,
        stock=2,
    )
