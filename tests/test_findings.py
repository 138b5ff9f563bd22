"""Test reports and checks on small synthetic inputs against hand-computed results."""

import json
from decimal import Decimal

import pytest

from tallyhouse.functions.times import MAX_TIMESTAMP
from tallyhouse.queries import chat, economy, insights, loads
from tests.support import timestamp_at_minute, values, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_message(message_id, **overrides):
    return dict(message_id=message_id, chat_id="G", sender="ana") | overrides


def test_finds_orphaned_keys_across_tables_and_arrays(run):
    valid_keys = dict(game_id="G", country_id=1, resource_no=1, round_id=1)
    line_items = [dict(resource_no=resource_no) for resource_no in (1, 7, 7)]
    result_df = run(
        loads.check_stored_keys,
        **dict.fromkeys(
            ["games", "countries", "game_resources", "rounds", "stock"], [valid_keys]
        ),
        ledger=[valid_keys | dict(quota_resource_no=6, round_id=None)],
        buildings=[valid_keys | dict(upkeep_costs=line_items)],
        trades=[valid_keys | dict(legs=line_items)] * 2,
        requests=[
            dict(game_id="X"),
            valid_keys | dict(destination_id=2, give_resource_no=8),
        ],
        messages=[
            make_message("a", chat_id="Y"),
            make_message("b", content=dict(proposal=dict(offered=line_items))),
        ],
    )
    assert values(result_df, "table_name", "column_name", "value", "row_count") == [
        ("buildings", "upkeep_costs.resource_no", "7", 1),
        ("ledger", "quota_resource_no", "6", 1),
        ("messages", "chat_id", "Y", 1),
        ("messages", "content.proposal.offered.resource_no", "7", 1),
        ("requests", "destination_id", "2", 1),
        ("requests", "game_id", "X", 1),
        ("requests", "give_resource_no", "8", 1),
        ("trades", "legs.resource_no", "7", 2),
    ]


def test_duplicate_postings_exclude_null_game_round_or_country(run):
    grant = dict(game_id="G", round_id=1, country_id=1, entry_kind="grant", produced=10)
    variants = [{}, dict(round_id=None), dict(game_id=None), dict(country_id=None)]
    entries = [
        grant | variant | dict(entry_id=n) for n, variant in enumerate(variants * 3)
    ]
    result_df = run(economy.double_postings, ledger=entries)
    assert values(result_df, "first_entry_id", "entry_count", "excess_produced") == [
        (0, 3, 20)
    ]


def test_moderation_queue_lists_unmoderated_reports_with_null_timestamps_last(run):
    def make_reported_message(message_id, status, *minutes):
        reports = [
            dict(reporter=str(n), ts=minute and timestamp_at_minute(minute))
            for n, minute in enumerate(minutes)
        ]
        return make_message(
            message_id, status=status, interactions=dict(reports=reports)
        )

    messages = [
        make_reported_message("no time", "activo", None),
        make_reported_message("no status", None, 5),
        make_reported_message("oldest", "Activo", 1),
        make_reported_message("two reporters", "activo", 9, 9),
        make_reported_message("moderated", "moderado", 1),
        make_reported_message("removed", "eliminado", 1),
        make_reported_message("not reported", "activo"),
    ]
    queue = values(
        run(chat.moderation_queue, messages=messages), "priority", "message_id"
    )
    assert queue == [
        (1, "two reporters"),
        (2, "oldest"),
        (3, "no status"),
        (4, "no time"),
    ]


@pytest.mark.parametrize("minutes", [999_999_999_999, 2**63 - 1, 10**11])
def test_overflowing_mute_is_clamped_to_max_timestamp(run, minutes):
    sanctioned = make_message(
        "cause",
        moderation=dict(
            ts=timestamp_at_minute(1), sanction=dict(mute_duration=minutes)
        ),
    )
    messages = [
        sanctioned,
        make_message("before", ts=timestamp_at_minute(0)),
        make_message("after", ts=timestamp_at_minute(10**6)),
    ]
    result_df = run(chat.messages_while_muted, messages=messages)
    assert values(result_df, "message_id", "muted_until") == [("after", MAX_TIMESTAMP)]


def test_reports_each_chat_rule_violation(run):
    chat_settings = dict(allow_private=False, max_chars=3, allow_emojis=False)
    result_df = run(
        chat.chat_rule_violations,
        games=[
            dict(
                game_id="G",
                chat=dict(settings=chat_settings, participants=[dict(alias="ana")]),
            )
        ],
        messages=[
            make_message("fine", content=dict(text="añó", emojis=[])),
            make_message(
                "rude", visibility="privado", content=dict(text="long", emojis=["😀"])
            ),
            make_message("stranger", sender="Ana"),
            make_message("lost", chat_id="H"),
        ],
    )
    assert values(result_df, "message_id", "rule") == [
        ("lost", "UNKNOWN_CHAT"),
        ("rude", "EMOJIS_NOT_ALLOWED"),
        ("rude", "PRIVATE_NOT_ALLOWED"),
        ("rude", "TOO_LONG"),
        ("stranger", "NOT_PARTICIPANT"),
    ]


def test_rejected_leg_does_not_consume_capacity(run):
    legs = [dict(qty=Decimal(qty)) for qty in (60, 60, 40)]
    result_df = run(
        economy.admit_cargo,
        asset_types=[dict(type_id=1, family="transport", capacity=100)],
        trades=[
            dict(trade_id=1, transport_id=1, legs=legs),
            dict(trade_id=2, legs=legs[:1]),
        ],
    )
    assert values(result_df, "trade_id", "leg_no", "reject_code", "loaded") == [
        (1, 1, None, 60),
        (1, 2, "CARGO_OVER_CAPACITY", 60),
        (1, 3, None, 100),
        (2, 1, "UNKNOWN_TRANSPORT", 0),
    ]


def test_assigns_events_to_round_active_at_event_time(run):
    first_round = dict(
        game_id="G",
        round_id=1,
        started_at=timestamp_at_minute(10),
        ended_at=timestamp_at_minute(20),
    )
    activity_df = run(
        insights.round_activity,
        rounds=[
            first_round,
            dict(game_id="G", round_id=2, started_at=timestamp_at_minute(30)),
        ],
        messages=[
            make_message(str(minute), ts=timestamp_at_minute(minute))
            for minute in (9, 10, 19, 20, 30)
        ],
        trades=[dict(trade_id=1, game_id="G", traded_at=timestamp_at_minute(99))],
        ledger=[dict(game_id="G", round_id=1, produced=4, debt=0)] * 2,
    )
    columns = "round_id", "message_count", "sender_count", "trade_count", "produced"
    assert values(activity_df, *columns) == [(1, 2, 1, 0, 8), (2, 1, 1, 1, 0)]


REVERSED_DATE_RANGE = dict(started_at="2025-01-02", ended_at="2025-01-01")
DUMP = [
    ("games", dict(game_id="G", name="x", created_at="2025-01-01", current_turn=100)),
    ("games", dict(game_id="G", name="", created_at="2025-01-01")),
    ("transports", dict(transport_id=1, kind="Tren")),
    ("rounds", dict(round_id=1, game_id="H", round_no=1) | REVERSED_DATE_RANGE),
    ("ledger", dict(entry_id=1, game_id="H", consumed=0, produced=0, debt=0)),
]


@pytest.mark.parametrize(
    "query, columns, expected",
    [
        (
            loads.check_type_bounds,
            "line_id column_name actual_size",
            (0, "current_turn", 3),
        ),
        (loads.check_not_null, "line_id column_name", (1, "name")),
        (loads.check_unique_keys, "first_line_id last_line_id line_count", (0, 1, 2)),
        (loads.check_enums, "line_id bad_value", (2, "Tren")),
        (
            loads.apply_defaults,
            "line_id column_name filled_value",
            (2, "capacity", "0"),
        ),
        (loads.check_foreign_keys, "line_id parent_source", (3, "games")),
        (loads.check_row_rules, "line_id source", (3, "rounds")),
    ],
)
def test_each_dump_check_returns_only_the_expected_finding(
    run, query, columns, expected
):
    lines = [
        dict(line_id=line_id, source=source, body=json.dumps(row))
        for line_id, (source, row) in enumerate(DUMP)
    ]
    assert values(run(query, dump_lines=lines), *columns.split()) == [expected]
