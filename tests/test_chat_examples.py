"""Tests for the chat operators, using a short synthetic conversation."""

import pytest

from tallyhouse.operators.chat import activity, content, directory, histories
from tests.support import collect_rows, timestamp_at_minute, create_state, values


def make_message(
    seq, sender, recipient=None, kind="texto", likes=0, reports=0, chat_id="G"
):
    return dict(
        message_id=str(seq),
        chat_id=chat_id,
        ts=timestamp_at_minute(seq),
        visibility="privado" if recipient else "publico",
        sender=sender,
        recipient=recipient,
        content=dict(kind=kind),
        interactions=dict(likes=["x"] * likes, reports=[dict(reporter="x")] * reports),
    )


@pytest.fixture(scope="module")
def state(spark):
    dan, ana = (
        dict(alias=a, active=a == "ana", messages_sent=99) for a in ("dan", "ana")
    )
    chat = dict(
        participants=[dan, ana, None, dan], stats=dict(messages=38), schema_version="1"
    )
    return create_state(
        spark,
        games=[dict(game_id="G", chat=chat), dict(game_id="H")],
        messages=[
            make_message(1, "ana", likes=2),
            make_message(2, "bo", "ana", kind="propuesta_comercio"),
            make_message(3, "cris", kind="accion_juego", likes=2),
            make_message(4, "dan", reports=2),
            make_message(5, "ana", kind="estrategia_compartida", likes=2),
            make_message(6, "ana", "cris", likes=1),
            make_message(7, "ana", "bo", chat_id="H"),
        ],
    )


@pytest.mark.parametrize(
    "history, arguments, expected",
    [
        (histories.public_history, ["G"], "1345"),
        (histories.private_history, ["G", "ana"], "26"),
        (histories.chat_timeline, ["G"], "123456"),
        (histories.private_threads, ["G", "ana", "cris"], "6"),
        (histories.private_threads, ["G", "cris", "ana"], ""),
        (histories.sent_by_user, ["ana"], "7651"),
        (histories.received_by_user, ["ana"], "2"),
        (
            histories.private_inbox_between,
            [timestamp_at_minute(2), timestamp_at_minute(6)],
            "2",
        ),
    ],
)
def test_histories_return_matching_messages_in_order(
    state, history, arguments, expected
):
    actual = values(history(state["messages"], *arguments), "position", "message_id")
    assert actual == list(enumerate(expected, 1))


def test_top_senders_break_ties_by_alias(state):
    top_senders_df = activity.top_sender(state["messages"], "G", k=2)
    assert values(top_senders_df, "alias", "messages_sent") == [("ana", 3), ("bo", 1)]


def test_filters_messages_by_content_type(state):
    proposals_df = content.messages_by_content_type(
        state["messages"], "propuesta_comercio"
    )
    assert values(proposals_df, "message_id", "offered_count", "goals") == [
        ("2", 0, None)
    ]


def test_inactive_participant_has_no_active_chats(state):
    chats_df = directory.extract_chats(state["games"])
    assert directory.active_participants(chats_df, "dan").isEmpty()
    assert values(directory.active_participants(chats_df, "ana"), "chat_id") == [("G",)]


def get_chats_before_and_after_refresh(state, refresh_fn):
    refreshed_df = refresh_fn(state["games"], state["messages"]).replace["games"]
    return (
        [row["chat"] for row in collect_rows(df.orderBy("game_id"))]
        for df in (state["games"], refreshed_df)
    )


def test_chat_statistics_refresh_updates_only_stats(state):
    expected, actual = get_chats_before_and_after_refresh(
        state, directory.refresh_chat_statistics
    )
    counts = dict(messages=6, public_messages=4, private_messages=2, likes=7, reports=2)
    expected[0]["stats"] = counts | dict(last_message_at=timestamp_at_minute(6))
    assert actual == expected


def test_participant_refresh_preserves_order_duplicates_and_nulls(state):
    expected, actual = get_chats_before_and_after_refresh(
        state, directory.refresh_participant_statistics
    )
    for index, sent_count, report_count in [(0, 1, 2), (1, 3, 0), (3, 1, 2)]:
        expected[0]["participants"][index].update(
            messages_sent=sent_count, reports_received=report_count
        )
    assert actual == expected
