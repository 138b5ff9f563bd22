"""Every query with a DuckDB reference query returns the same rows as that reference."""

from importlib.resources import files

import pytest

from tallyhouse.cli import get_builtin_queries
from tallyhouse.plans.skew import TASK_ROWS_SETTING
from tests.support import (
    START_TIME,
    assert_same_rows,
    run_reference_query,
    write_tables,
)

QUERIES = get_builtin_queries()
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files("tallyhouse.queries") / f"sql/{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample, name):
    expected = run_reference_query(sample, name)
    result_df = QUERIES[name](spark, sample)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("fine_slices")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_tables_in_another_time_zone(spark, settings, rough, name):
    settings("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_same_rows(QUERIES[name](spark, rough), run_reference_query(rough, name))


@pytest.mark.usefixtures("fine_slices")
@pytest.mark.parametrize(
    "name",
    [
        "carry_debt",
        "charge_initial_costs",
        "debt_streak",
        "expel_defaulters",
        "ledger_statement",
        "replay_debt_counters",
        "supply_route_hops",
        "trade_blocs",
        "upsert_stock",
    ],
)
def test_matches_sql_when_games_exceed_task_limit(spark, settings, rough, name):
    settings(TASK_ROWS_SETTING, 3)
    assert_same_rows(QUERIES[name](spark, rough), run_reference_query(rough, name))


@pytest.fixture(scope="module")
def endless_game(spark, tmp_path_factory):
    """Write a game with one balance that is charged at 300 checkpoints and in debt at most."""
    balance_key = dict(game_id="G", country_id=1, resource_no=1)
    charges = [
        dict(
            entry_id=n,
            round_id=n,
            consumed=1995 + n % 7,
            debt=int(n % 3 > 0 or n > 150),
        )
        for n in range(1, 301)
    ]
    return write_tables(
        tmp_path_factory.mktemp("endless"),
        games=[balance_key | dict(current_turn=3000)],
        countries=[balance_key],
        stock=[balance_key],
        game_resources=[balance_key | dict(kind="pbn")],
        rounds=[
            balance_key | dict(round_id=n, round_no=10 * n, ended_at=START_TIME)
            for n in range(301)
        ],
        ledger=[
            balance_key | dict(entry_kind="charge", produced=7) | charge
            for charge in charges
        ],
    )


@pytest.mark.usefixtures("fine_slices")
@pytest.mark.parametrize(
    "name", ["carry_debt", "debt_streak", "ledger_statement", "replay_debt_counters"]
)
def test_matches_sql_when_balance_history_exceeds_task_limit(
    spark, settings, endless_game, name
):
    settings(TASK_ROWS_SETTING, 50)
    assert_same_rows(
        QUERIES[name](spark, endless_game), run_reference_query(endless_game, name)
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty, name):
    assert QUERIES[name](spark, empty).count() == 0
