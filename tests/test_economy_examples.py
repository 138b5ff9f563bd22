"""Tests for the economy rules against hand-calculated results on a small dataset."""

from decimal import Decimal

import pytest

from tallyhouse import Rules
from tallyhouse.operators.economy import (
    achievements,
    audit,
    calendar,
    construction,
    debt,
    orders,
    settlement,
    stock,
)
from tallyhouse.plans.scratch import as_table
from tallyhouse.queries import AS_OF
from tests.support import collect_rows, create_state, values

# Resource number -> (name, kind, base output, production limit).
RESOURCES = {
    4: ("Oro", "pbn", 3000, 8000),
    5: ("Piedra", "construccion", 3000, 5000),
    6: ("Madera", "construccion", 3000, 4000),
    7: ("Seda", "pbn", 3000, 10000),
    8: ("Cobre", "construccion", 3000, 3000),
    9: ("Arcilla", "construccion", 3000, 4000),
    10: ("Sal", "pbn", 3000, 5000),
    13: ("Jade", "pbn", 3000, 1000),
    14: ("Alimentos", "consumo", 2000, 10000),
    15: ("Energía", "consumo", 1500, 8000),
}
STOCK = {
    ("U", 4): {4: 1500, 5: 800, 6: 600, 7: 0, 8: 100, 10: 900, 14: 3000, 15: 2500},
    ("U", 5): {4: 0, 5: 0, 7: 2000, 8: 500, 9: 700, 14: 2000, 15: 1800},
    ("R", 6): {4: 1200, 5: 400, 6: 300},
}
PLAYERS = {
    ("M", 1): "",
    ("M", 2): "a",
    ("M", 3): "bcd",
    ("U", 4): "e",
    ("U", 5): "f",
    ("R", 6): "a",
}


def lines(amounts):
    return [
        dict(resource_no=resource_no, qty=qty) for resource_no, qty in amounts.items()
    ]


def create_economy_state(spark, open_round=1, requests=(), **overrides):
    def make_building(building_id, game_id, country_id, type_id, *amounts):
        line_items = dict(
            zip(["initial_costs", "upkeep_costs", "outputs"], map(lines, amounts))
        )
        owner = dict(game_id=game_id, country_id=country_id)
        return dict(building_id=building_id, type_id=type_id) | owner | line_items

    def make_country(game_id, country_id):
        return dict(
            game_id=game_id,
            country_id=country_id,
            status="ACTIVO",
            debt_counter=0,
            city_blocks=10,
            members=[dict(alias=alias) for alias in PLAYERS[game_id, country_id]],
            achievements=[dict(achievement_no=1)] if country_id == 4 else [],
        )

    columns = ["name", "kind", "base_output", "production_limit"]
    tables = dict(
        games=[
            dict(game_id=game, current_turn=turn)
            for game, turn in zip("URM", [2, 1, 3])
        ],
        countries=[make_country(*key) for key in PLAYERS],
        game_resources=[
            dict(game_id=game, resource_no=resource_no)
            | dict(zip(columns, RESOURCES[resource_no]))
            for game, resource_nos in (("U", RESOURCES), ("R", [4, 5, 6]))
            for resource_no in resource_nos
        ],
        stock=[
            dict(game_id=game, country_id=country_id) | line
            for (game, country_id), balances in STOCK.items()
            for line in lines(balances)
        ],
        rounds=[dict(game_id="U", round_id=open_round, round_no=open_round)],
        asset_types=[
            dict(type_id=1, family="building", category="transporte"),
            dict(type_id=2, family="building", category="produccion"),
            dict(type_id=101, family="transport", capacity=5000),
            dict(type_id=103, family="transport", capacity=1000),
        ],
        buildings=[
            make_building(2001, "U", 4, 1, {5: 800, 6: 600}, {5: 100, 6: 50}, {}),
            make_building(2002, "R", 6, 1, {5: 750}, {}, {}),
            make_building(2003, "U", 4, 2, {6: 500}, {8: 30}, {15: 200}),
        ],
        requests=[
            dict(seq=seq, game_id="U") | request for seq, request in enumerate(requests)
        ],
    )
    return create_state(spark, **tables | overrides)


def build(country_id, type_id):
    return dict(kind="build", country_id=country_id, type_id=type_id)


def barter(give_resource_no, give_qty, take_resource_no, take_qty, transport_id=101):
    goods = dict(
        give_resource_no=give_resource_no,
        take_resource_no=take_resource_no,
        transport_id=transport_id,
    )
    amounts = dict(give_qty=Decimal(give_qty), take_qty=Decimal(take_qty))
    return dict(kind="barter", country_id=4, destination_id=5) | goods | amounts


def award(country_id, achievement_no, reward, game_id="U"):
    fields = dict(name="Logro", description="Hecho", reward=reward, game_id=game_id)
    return (
        dict(kind="award", country_id=country_id, achievement_no=achievement_no)
        | fields
    )


def get_country_balances(changes, country_id):
    balances = changes.replace["stock"].filter(f"country_id = {country_id}")
    return dict(values(balances, "resource_no", "qty"))


def codes(changes):
    return [
        code for _, code in values(changes.reports["outcomes"], "seq", "reject_code")
    ]


def test_initial_costs_are_charged_only_with_sufficient_stock(spark):
    charges = construction.charge_initial_costs(create_economy_state(spark))
    assert values(charges, "building_id", "resource_no", "reject_code", "balance") == [
        (2001, 5, None, 0),
        (2001, 6, None, 0),
        (2002, 5, "INSUFFICIENT_STOCK", 400),
        (2003, 6, "INSUFFICIENT_STOCK", 0),
    ]


def test_reward_funds_later_build_request(spark):
    rejected_requests = [build(5, 1), build(4, 1), build(4, 3), build(5, 2)]
    state = create_economy_state(
        spark, requests=[*rejected_requests, award(5, 2, "6:500"), build(5, 2)]
    )
    changes = orders.process_request_log(state, state["requests"], AS_OF)
    reject_codes = ["CANNOT_AFFORD", "DUPLICATE_BUILDING", "NO_COSTS", "CANNOT_AFFORD"]
    assert codes(changes) == [*reject_codes, None, None]
    new_buildings = changes.append["buildings"]
    assert values(new_buildings, *new_buildings.columns) == [
        (2004, "U", 5, 2, [], [], [])
    ]
    assert get_country_balances(changes, 5)[6] == 0


def test_barters_transfer_stock_or_report_first_failed_check(spark):
    requests = [
        barter(5, 100, 9, 200),
        barter(5, 600, 9, 500, transport_id=103),
        barter(5, 400, 9, 200, transport_id=103),
        barter(5, 900, 9, 100),
        barter(5, 100, 9, 800),
        barter(8, 50, 8, 50),
    ]
    state = create_economy_state(spark, requests=requests)
    changes = orders.settle_barters(state, state["requests"], AS_OF)
    assert codes(changes) == [
        None,
        "LOAD_OVER_CAPACITY",
        "CARGO_OVER_CAPACITY",
        "ORIGIN_SHORT",
        "DESTINATION_SHORT",
        "SAME_RESOURCE",
    ]
    assert get_country_balances(changes, 4) == STOCK["U", 4] | {5: 700, 9: 200}
    assert get_country_balances(changes, 5) == STOCK["U", 5] | {5: 100, 9: 500}
    [trade] = collect_rows(changes.append["trades"])
    assert (trade["trade_id"], trade["kind"], trade["traded_at"]) == (
        1,
        "TRUEQUE",
        AS_OF,
    )
    assert [tuple(leg.values()) for leg in trade["legs"]] == [
        ("origin", 5, 100, "ENVIO"),
        ("destination", 5, 100, "RECEPCION"),
        ("destination", 9, 200, "ENVIO"),
        ("origin", 9, 200, "RECEPCION"),
    ]


def test_rewards_are_capped_only_for_existing_balances(spark):
    reward = "6:500, 13:5000, 8:9000"
    invalid_player_count_awards = [award(1, 1, reward, "M"), award(3, 1, reward, "M")]
    state = create_economy_state(
        spark,
        requests=[
            award(5, 2, reward),
            award(4, 1, reward),
            *invalid_player_count_awards,
        ],
    )
    changes = orders.award_achievements(state, state["requests"], AS_OF)
    assert codes(changes) == [None, "ALREADY_AWARDED", "NO_PLAYER", "SEVERAL_PLAYERS"]
    assert get_country_balances(changes, 5) == STOCK["U", 5] | {
        6: 500,
        13: 5000,
        8: 9000,
    }
    countries = changes.replace["countries"]
    [[medal]] = [
        row["achievements"] for row in collect_rows(countries.filter("country_id = 5"))
    ]
    assert tuple(medal.values()) == (2, "Logro", "Hecho", reward, AS_OF)
    medal_counts = dict(
        values(achievements.player_medals(countries), "alias", "medals")
    )
    assert medal_counts == dict(a=0, b=0, c=0, d=0, e=1, f=1)


def test_storage_cap_is_applied_in_ledger_order(spark):
    balance_key = dict(game_id="U", country_id=4, resource_no=1)
    state = create_state(
        spark,
        stock=[balance_key | dict(qty=90)],
        game_resources=[balance_key | dict(production_limit=50)],
        ledger=[
            balance_key | dict(entry_id=1, produced=50, consumed=0),
            balance_key | dict(entry_id=2, produced=0, consumed=30),
        ],
    )
    capped = stock.cap_storage(
        state["ledger"],
        state["stock"],
        state["game_resources"],
        Rules(storage_factor=2),
    )
    assert values(capped, "entry_id", "balance", "clipped") == [
        (1, 100, 40),
        (2, 70, 0),
    ]


def test_debt_compounds_until_checkpoint_is_paid(spark):
    charge = dict(game_id="U", country_id=4, resource_no=4, entry_kind="charge")
    state = create_economy_state(
        spark,
        rounds=[dict(game_id="U", round_id=-n, round_no=10 * n) for n in range(1, 6)],
        ledger=[
            charge | dict(entry_id=n, round_id=-n, consumed=2000 - shortfall)
            for n, shortfall in enumerate([3, 3, 3, 0, 3], 1)
        ],
    )
    debts = values(debt.carry_debt(state), "round_no", "debt")
    assert [amount for _, amount in debts] == [3, 8, 15, 0, 3]


STOCK_AFTER_PRODUCTION = {
    4: STOCK["U", 4] | {5: 3700, 6: 3550, 8: 3070, 14: 5000, 15: 4200},
    5: STOCK["U", 5] | {5: 3000, 8: 3500, 9: 3700, 14: 4000, 15: 3300},
}


def test_non_checkpoint_round_only_applies_production(spark):
    changes = settlement.settle_round(create_economy_state(spark, open_round=1), AS_OF)
    assert {
        country: get_country_balances(changes, country) for country in (4, 5)
    } == STOCK_AFTER_PRODUCTION
    assert get_country_balances(changes, 6) == STOCK["R", 6]
    assert changes.append["ledger"].isEmpty()
    assert dict(values(changes.replace["games"], "game_id", "current_turn")) == dict(
        U=1, R=1, M=3
    )


@pytest.mark.parametrize(
    "rules, eaten, entry_count, standings",
    [
        (Rules(), 10, 9, [(4, 1, "ACTIVO"), (5, 1, "ACTIVO")]),
        (
            Rules(city_charges=2, count_each_charge=True),
            20,
            13,
            [(4, 3, "ELIMINADO"), (5, 0, "ACTIVO")],
        ),
    ],
)
def test_checkpoint_applies_city_and_pbn_charges(
    spark, rules, eaten, entry_count, standings
):
    changes = settlement.settle_round(
        create_economy_state(spark, open_round=10), AS_OF, rules
    )
    updated_balances = {
        4: 10000,
        7: 10000,
        10: 10000,
        14: 5000 - eaten,
        15: 4200 - eaten,
    }
    assert (
        get_country_balances(changes, 4) == STOCK_AFTER_PRODUCTION[4] | updated_balances
    )
    entries = changes.append["ledger"]
    assert values(entries, "entry_id") == [(n + 1,) for n in range(entry_count)]
    debts = values(entries.filter("debt > 0"), "country_id", "resource_no", "debt")
    assert debts == [(4, 4, 500), (4, 7, 2000), (4, 10, 1100), (5, 4, 2000)]
    countries = changes.replace["countries"].filter("game_id = 'U'")
    assert values(countries, "country_id", "debt_counter", "status") == standings


def test_players_are_expelled_after_three_audits_in_debt(spark):
    state = create_economy_state(spark, open_round=10)
    changes = audit.audit_round(state, AS_OF)
    counts = (
        changes.reports["posted_entries"]
        .groupBy("entry_kind", "debt", "suspended")
        .count()
    )
    assert values(counts, *counts.columns) == [
        ("audit", 3000, None, 8),
        ("audit", 4500, None, 2),
        ("audit", 7500, None, 2),
        ("grant", 0, False, 2),
        ("grant", 0, True, 3),
        ("output", 0, False, 1),
    ]
    updated_balances = {4: 11500, 5: 700, 6: 550, 7: 10000, 8: 70, 10: 10900, 15: 2700}
    assert get_country_balances(changes, 4) == STOCK["U", 4] | updated_balances
    assert dict(values(changes.replace["games"], "game_id", "current_turn")) == dict(
        U=3, R=1, M=3
    )
    assert values(changes.replace["rounds"], "ended_at") == [(AS_OF,)]

    for checkpoint, remaining_players in ((20, "abcdef"), (30, "abcd")):
        state["ledger"] = as_table(state["ledger"].union(changes.append["ledger"]))
        state["rounds"] = state["rounds"].union(
            create_economy_state(spark, open_round=checkpoint)["rounds"]
        )
        changes = audit.audit_round(state, AS_OF)
        medals = achievements.player_medals(changes.replace["countries"])
        assert values(medals, "alias") == [(alias,) for alias in remaining_players]


def test_open_round_increments_numbers_per_game_and_ids_globally(spark):
    new_rounds = calendar.open_round(
        create_economy_state(spark, open_round=30), AS_OF
    ).append["rounds"]
    assert values(new_rounds, *new_rounds.columns) == [
        ("M", 31, 1, AS_OF, None),
        ("R", 32, 1, AS_OF, None),
        ("U", 33, 31, AS_OF, None),
    ]
