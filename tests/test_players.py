"""Test player profiles and data erasure with synthetic players and messages."""

from copy import deepcopy

from tallyhouse import jobs
from tests.support import assert_same_rows, read_tables, values, write_tables


def write_alias_table(spark, output_dir, *aliases):
    spark.createDataFrame(aliases, "string").toDF("alias").write.parquet(
        str(output_dir)
    )
    return str(output_dir)


def test_profiles_count_shared_countries_in_full_and_deduplicate_trades(
    spark, tmp_path
):
    def make_country(country_id, *aliases):
        members = [dict(alias=alias) for alias in aliases]
        return dict(
            game_id="G",
            country_id=country_id,
            members=members,
            achievements=[{}] * country_id,
        )

    state_dir = write_tables(
        tmp_path / "state",
        countries=[make_country(1, "ana", "ana", "bo"), make_country(2, "ana")],
        games=[dict(game_id="G", chat=dict(participants=[dict(alias="Ana")] * 2))],
        trades=[
            dict(trade_id=n, game_id="G", origin_id=1, destination_id=2) for n in (1, 2)
        ],
        ledger=[dict(game_id=game, country_id=1, debt=7) for game in ("G", "H", None)],
    )
    players_dir = write_alias_table(spark, tmp_path / "players", "bo", "new", None)
    profiles_df = jobs.player_profiles(
        spark, state_dir, f"{tmp_path}/out", players_dir
    )["profiles"]
    assert values(profiles_df, *profiles_df.columns[:6]) == [
        ("Ana", 0, 0, 0, 0, 1),
        ("ana", 1, 3, 2, 7, 0),
        ("bo", 1, 1, 2, 7, 0),
        ("new", 0, 0, 0, 0, 0),
    ]


def reference_erase_players(tables, aliases):
    def remove_matching_items(record, field, alias_field=None):
        if record and record[field]:
            item_aliases = [
                (item, item[alias_field] if item and alias_field else item)
                for item in record[field]
            ]
            record[field] = [
                item for item, alias in item_aliases if alias not in aliases
            ]

    def nullify_matching_field(record, field):
        if record and record[field] in aliases:
            record[field] = None

    games, countries, messages = (
        deepcopy(tables[n]) for n in ("games", "countries", "messages")
    )
    for game in games:
        remove_matching_items(game["chat"], "participants", "alias")
    for country in countries:
        remove_matching_items(country, "members", "alias")
    for message in messages:
        remove_matching_items(message["interactions"], "likes")
        remove_matching_items(message["interactions"], "reports", "reporter")
        nullify_matching_field(message, "recipient")
        nullify_matching_field(message["moderation"], "moderator")
    retained_messages = [
        message for message in messages if message["sender"] not in aliases
    ]
    return dict(games=games, countries=countries, messages=retained_messages)


def test_erasure_changes_only_alias_references_and_is_idempotent(
    spark, rough, tmp_path
):
    tables = read_tables(rough)
    for message, moderator in zip(tables["messages"], ["ana", "Ana", "bo"] * 10):
        if message["moderation"]:
            message["moderation"]["moderator"] = moderator
    chat_dir = write_tables(tmp_path / "chat", messages=tables["messages"])
    aliases_dir = write_alias_table(
        spark, tmp_path / "aliases", "ana", "ana", "zed ", "zed", None
    )

    first = jobs.erase_players(
        spark, rough, aliases_dir, f"{tmp_path}/first", messages=chat_dir
    )
    second = jobs.erase_players(
        spark, f"{tmp_path}/first", aliases_dir, f"{tmp_path}/second"
    )
    for name, expected in reference_erase_players(tables, {"ana", "zed "}).items():
        assert_same_rows(first[name], expected)
        assert_same_rows(second[name], expected)
    deleted_count = first["erasures"].filter("outcome = 'deleted'").count()
    assert deleted_count == len(tables["messages"]) - first["messages"].count() > 0
    assert second["erasures"].isEmpty()
