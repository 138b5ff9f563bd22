"""Tests for expulsions in the round audit, and Spark job counts for audits and awards."""

from dataclasses import replace

import pytest

from tallyhouse import jobs
from tallyhouse.queries import AS_OF, economy
from tallyhouse.rules import STANDARD
from tests.support import (
    START_TIME,
    assert_same_rows,
    run_reference_query,
    values,
    write_tables,
)

FOOD, ENERGY, PBN = 1, 2, 3


def debts(resource_no, *round_nos):
    return [
        dict(resource_no=resource_no, round_id=round_no, debt=5)
        for round_no in round_nos
    ]


def make_open_round_entries(resource_no, **fields):
    return [dict(resource_no=resource_no, round_id=40, **fields)]


FOOD_CONSUMED_ENTRIES = make_open_round_entries(FOOD, consumed=5000)
AUDIT_ENTRY_FIELDS = dict(entry_kind="audit", quota_resource_no=FOOD)
# Country name -> (ledger entries, whether closing round 40 expels it). Consumption defaults to 0.
CASES = {
    "third debt is new": (debts(FOOD, 20, 30), True),
    "food and energy at once": (debts(FOOD, 20, 30) + debts(ENERGY, 20, 30), True),
    "debts alternate": (debts(FOOD, 20) + debts(ENERGY, 30), False),
    "a checkpoint without debt": (debts(FOOD, 10, 30), False),
    "one debt posted twice": (debts(FOOD, 30, 30), False),
    "debt between checkpoints": (debts(FOOD, 30, 35), False),
    "quota met at last": (debts(FOOD, 20, 30) + FOOD_CONSUMED_ENTRIES, False),
    "quota met but debt posted": (
        debts(FOOD, 20, 30, 40) + FOOD_CONSUMED_ENTRIES,
        True,
    ),
    "audited without debt": (
        debts(FOOD, 20, 30) + make_open_round_entries(FOOD, **AUDIT_ENTRY_FIELDS),
        False,
    ),
    "audited with debt": (
        debts(FOOD, 20, 30)
        + make_open_round_entries(FOOD, debt=1, **AUDIT_ENTRY_FIELDS),
        True,
    ),
    "expulsion posted": (
        debts(FOOD, 20, 30) + make_open_round_entries(None, entry_kind="expulsion"),
        True,
    ),
    "only PBN": (debts(PBN, 20, 30), False),
    "holds nothing": (debts(FOOD, 20, 30), False),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    resources = {
        FOOD: ("Alimento", "consumo"),
        ENERGY: ("Energia", "consumo"),
        PBN: ("PBN", "pbn"),
    }
    player = dict(alias="ana", turn_order=1, joined_at=START_TIME)
    tables = dict(
        games=[dict(current_turn=39)],
        rounds=[
            dict(round_id=round_no, round_no=round_no) for round_no in range(1, 41)
        ],
        game_resources=[
            dict(resource_no=resource_no, name=name, kind=kind, production_limit=100)
            for resource_no, (name, kind) in resources.items()
        ],
        countries=[
            dict(country_id=i, name=name, members=[player])
            for i, name in enumerate(CASES)
        ],
        stock=[
            dict(country_id=i, resource_no=resource_no, qty=0)
            for i, name in enumerate(CASES)
            for resource_no in resources
            if name != "holds nothing"
        ],
        ledger=[
            dict(entry_id=10 * i + j, country_id=i, consumed=0, produced=0, debt=0)
            | entry
            for i, (entries, _) in enumerate(CASES.values())
            for j, entry in enumerate(entries)
        ],
    )
    game_tables = {
        name: [row | {"game_id": "G"} for row in rows] for name, rows in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("debtors"), **game_tables)


def get_countries_without_players(snapshot):
    return {
        name
        for (name,) in values(snapshot["countries"].filter("size(members) = 0"), "name")
    }


def test_audit_round_expels_expected_countries(spark, folder, tmp_path):
    result = jobs.audit_round(spark, folder, str(tmp_path), AS_OF)
    assert get_countries_without_players(result) == {
        name for name, (_, expelled) in CASES.items() if expelled
    }
    assert result["countries"].count() == len(CASES)
    assert_same_rows(
        result["posted_entries"], run_reference_query(folder, "audit_round")
    )


def test_single_strike_rule_expels_without_prior_debt(spark, folder, tmp_path):
    result = jobs.audit_round(
        spark, folder, str(tmp_path), AS_OF, replace(STANDARD, strikes=1)
    )
    assert get_countries_without_players(result) == set(CASES) - {"holds nothing"}


@pytest.mark.parametrize(
    "query, most_jobs", [(economy.award_achievements, 27), (economy.audit_round, 76)]
)
def test_spark_job_count_stays_within_limit(spark, rough, query, most_jobs):
    sc = spark.sparkContext
    sc.setJobGroup(query.__name__, "counted")
    try:
        query(spark, rough).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(query.__name__)) <= most_jobs
