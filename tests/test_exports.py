"""Tests for reading exports. All records are synthetic, and many are deliberately malformed."""

import bz2
import gzip
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from tallyhouse import Snapshot, cli, jobs
from tallyhouse.functions.json_text import parse_json_object, quote_decimals
from tallyhouse.operators.economy.archive import flatten_tables
from tallyhouse.queries import AS_OF, chat, loads, streams
from tallyhouse.sources import exports
from tallyhouse.sources.documents import CHAT_EXPORT_SCHEMA, MESSAGE_EXPORT_SCHEMA
from tallyhouse.sources.dump import load_table
from tallyhouse.sources.dump_schema import TABLES
from tallyhouse.sources.export_files import infer_source
from tallyhouse.sources.exports import read_export
from tests.support import (
    add_file_atomically,
    assert_same_rows,
    read_tables,
    create_state,
    values,
    write_tables,
)


def test_schema_declares_all_tables_and_keys():
    assert len(TABLES) == 19
    assert sum(len(table.parents) for table in TABLES.values()) == 28
    assert (
        sum(f.default is not None for table in TABLES.values() for f in table.fields)
        == 21
    )


def test_json_parsing_requires_single_object_and_preserves_precision(spark):
    long_text = 'x\\"1,' * 50_000
    cases = {
        '{"a": 12345678.50 ,"b":-0,"c":1e3}': {
            "a": "12345678.50",
            "b": "-0",
            "c": "1e3",
        },
        ' {"a":"1, \\" 2,","3":null} ': {"a": '1, " 2,', "3": None},
        f'{{"a":"{long_text}","b":1.0}}': {
            "a": long_text.replace("\\", ""),
            "b": "1.0",
        },
        "{}": {},
    }
    invalid = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1},{}',
        "{'a':1}",
        "{1:2}",
        '{"a":01}',
    ]
    cases |= dict.fromkeys(
        [*invalid, '{"a":NaN}', '{"a":1,}', '{"a":1}]', "[{}]", "null", "7", ""]
    )
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    fields = parse_json_object(quote_decimals(col("text")))
    assert dict(df.select("text", fields).collect()) == cases


def test_values_are_cast_rounded_and_defaulted(spark):
    amounts = [
        "1.005",
        '"-2.5"',
        '""',
        "null",
        "1234567890123456.78",
        "1" * 19,
        "1e2",
        '" 1"',
    ]
    bodies = [
        "{}",
        *(f'{{"qty":{amount},"country_id":{amount}}}' for amount in amounts),
    ]
    lines = [
        dict(line_id=i, source="trade_legs", body=body) for i, body in enumerate(bodies)
    ]
    legs = load_table(
        create_state(spark, dump_lines=lines)["dump_lines"], "trade_legs", AS_OF
    )
    assert values(legs, "line_id", "qty", "country_id") == [
        (0, 0, None),
        (1, Decimal("1.01"), 1),
        (2, Decimal("-2.5"), -3),
        (3, None, None),
        (4, None, None),
        (5, Decimal("1234567890123456.78"), 1234567890123457),
    ]


def test_text_dump_is_loaded_and_orphan_rejections_cascade(spark, settings, tmp_path):
    settings("spark.sql.session.timeZone", "America/Montevideo")
    (tmp_path / "games.csv").write_text(
        'game_id,name\nA,"Uno, ""dos""\ntres"\nB,\nC,too,many\n'
    )
    country = dict(
        country_id=1, debt_counter=0, status="ACTIVO", name="País", capital="C"
    )
    countries = [country | dict(game_id=game) for game in "ABA"]
    (tmp_path / "countries.json").write_text(json.dumps(countries, indent=2))
    rounds = '{"round_id":1,"game_id":"A","started_at":"2025-01-02"}\n{"round_id":\n'
    (tmp_path / "rounds.0001.jsonl.gz").write_bytes(gzip.compress(rounds.encode()))
    (tmp_path / "buildings.jsonl").write_text(
        '{"building_id":1,"country_id":1,"game_id":"B"}\n'
    )

    loaded = jobs.load_economy_dump(
        spark, str(tmp_path), str(tmp_path / "_output"), AS_OF
    )
    assert values(loaded["outcomes"], "line_id", "source", "outcome") == [
        (1, "buildings", "ORPHAN"),
        (2, "countries", "LOADED"),
        (3, "countries", "ORPHAN"),
        (4, "countries", "DUPLICATE_KEY"),
        (5, "games", "LOADED"),
        (6, "games", "NULL_VALUE"),
        (7, "games", "UNREADABLE"),
        (8, "rounds", "LOADED"),
        (9, "rounds", "UNREADABLE"),
    ]
    assert values(loaded["games"], "name", "created_at") == [
        ('Uno, "dos"\ntres', AS_OF)
    ]
    assert values(loaded["rounds"], "started_at") == [
        (datetime(2025, 1, 2, tzinfo=UTC),)
    ]
    unreadable = loaded["quarantine"].filter("outcome = 'UNREADABLE'")
    assert values(unreadable, "body") == [("C,too,many",), ('{"round_id":',)]
    assert set(TABLES) <= set(loaded) and loaded["ledger"].isEmpty()


def test_all_file_formats_produce_same_typed_rows(spark, tmp_path):
    leg = dict(trade_id=1, resource_no=None, qty=12345678.25)
    (tmp_path / "trade_legs.1.json").write_text(json.dumps([leg]))
    (tmp_path / "trade_legs.2.json").write_text(json.dumps(leg, indent=1))
    (tmp_path / "trade_legs.3.json").write_text(f"{json.dumps(leg)}\n" * 2)
    (tmp_path / "trade_legs.csv").write_text(
        "trade_id,resource_no,qty\n1,,12345678.25\n"
    )
    df = spark.sql("SELECT 1 AS trade_id, int(NULL) AS resource_no, 12345678.25 AS qty")
    df.write.parquet(str(tmp_path / "trade_legs.parquet"))
    legs = load_table(read_export(spark, str(tmp_path)), "trade_legs", AS_OF)
    assert values(legs, *leg) == [tuple(leg.values())] * 6


def test_each_parquet_file_is_read_with_its_own_schema(spark, tmp_path):
    columns_by_year = {
        2023: dict(entry_id=[1]),
        2024: dict(entry_id=[2, 3], debt=[5, None]),
        2025: dict(debt=["7"], entry_id=["4"]),
    }
    for year, columns in columns_by_year.items():
        pq.write_table(pa.table(columns), tmp_path / f"ledger-{year}.parquet")
    ledger = load_table(read_export(spark, str(tmp_path)), "ledger", AS_OF)
    assert values(ledger, "entry_id", "debt") == [(1, 0), (2, 5), (3, None), (4, 7)]


def test_multiple_partitioned_parquet_tables_preserve_partition_columns(
    spark, tmp_path
):
    for entry_id, game in enumerate("AB"):
        entries = pa.table(dict(entry_id=[entry_id], game_id=[game]))
        pq.write_to_dataset(
            entries, tmp_path / f"ledger-{entry_id}.parquet", ["game_id"]
        )
    ledger = load_table(read_export(spark, str(tmp_path)), "ledger", AS_OF)
    assert values(ledger, "entry_id", "game_id") == [(0, "A"), (1, "B")]


def test_parquet_booleans_and_floats_are_cast_to_target_types(spark, tmp_path):
    columns = dict(
        entry_id=[1.0, 1e7, 123456789012345.0, 4.0],
        debt=pa.array([1e-7, -2.5, None, float("nan")], pa.float32()),
        suspended=[True, False, None, True],
    )
    pq.write_table(pa.table(columns), tmp_path / "ledger.parquet")
    ledger = load_table(read_export(spark, str(tmp_path)), "ledger", AS_OF)
    assert values(ledger, "line_id", *columns) == [
        (1, 1, 0, True),
        (2, 10_000_000, -3, False),
        (3, 123456789012345, None, None),
    ]


def test_unknown_columns_are_ignored_regardless_of_name(spark, tmp_path):
    names = [
        "entry_id",
        "price.eur",
        "a`b",
        "_metadata",
        "_corrupt_record",
        "file",
        "body",
    ]
    (tmp_path / "ledger.csv").write_text(
        f"{','.join(names)}\n{','.join('1' * len(names))}\n"
    )
    pq.write_table(pa.table(dict.fromkeys(names, [2])), tmp_path / "ledger.parquet")
    ledger = load_table(read_export(spark, str(tmp_path)), "ledger", AS_OF)
    assert values(ledger, "entry_id") == [(1,), (2,)]


def test_column_matching_is_case_insensitive(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text("ENTRY_ID,Debt\n1,10\n")
    pq.write_table(pa.table(dict(ENTRY_ID=[2], Debt=[20])), tmp_path / "ledger.parquet")
    ledger = load_table(read_export(spark, str(tmp_path)), "ledger", AS_OF)
    assert values(ledger, "entry_id", "debt") == [(1, 10), (2, 20)]


def test_csv_header_allows_empty_names_but_rejects_duplicates(spark, tmp_path):
    (tmp_path / "ledger-1.csv").write_text(",entry_id,debt,\n0,1,10,\n")
    ledger = load_table(read_export(spark, str(tmp_path)), "ledger", AS_OF)
    assert values(ledger, "entry_id", "debt") == [(1, 10)]
    (tmp_path / "ledger-2.csv").write_text('entry_id,debt,"DEBT"\n2,20,30\n')
    with pytest.raises(ValueError, match="named twice.*ledger-2.csv"):
        read_export(spark, str(tmp_path))


def test_line_order_is_preserved_across_file_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "stock.jsonl").write_text("".join(f"{n}\n" for n in range(1, 1001)))
    lines = values(read_export(spark, str(tmp_path)), "line_id", "body")
    assert lines == [(n, str(n)) for n in range(1, 1001)]


def make_message_json(message_id, timestamp=None):
    return json.dumps(
        {"_id": {"$oid": message_id}, "timestamp": timestamp and {"$date": timestamp}}
    )


def test_all_export_files_are_read(spark, tmp_path):
    (tmp_path / "messages").mkdir()
    names = [
        "messages.1.jsonl",
        "messages.3.ndjson",
        "messages.4.JSONL",
        "messages/part-0.jsonl",
    ]
    for name in [*names, "messages/_SUCCESS"]:
        (tmp_path / name).write_text(make_message_json(name))
    (tmp_path / "messages.2.jsonl.bz2").write_bytes(
        bz2.compress(make_message_json("packed").encode())
    )
    loaded = jobs.ingest_message_export(spark, str(tmp_path), str(tmp_path / "_output"))
    assert values(loaded["messages"], "message_id") == [
        (name,) for name in [*names, "packed"]
    ]


def test_unsupported_formats_raise_error_listing_files(spark, tmp_path):
    for name in ("messages.jsonl", "messages.xml", "ledger.csv.zip"):
        (tmp_path / name).write_text("{}")
    with pytest.raises(ValueError, match="ledger.csv.zip, messages.xml"):
        read_export(spark, str(tmp_path))


@pytest.mark.parametrize("source", [*TABLES, "messages", "chats"])
def test_infer_source_handles_dates_part_numbers_and_directories(source):
    stems = [
        "{}",
        "{}2",
        "{}_2",
        "{}-2025-03",
        "{}-part-0007",
        "{}_20250301T1015Z",
        "{} v2",
    ]
    stems += ["2025-03-01_{}", "db.{}", "{}.old", "{}/0001", "backup/2025/{}-1"]
    for stem in stems:
        assert infer_source(f"{stem.format(source)}.json") == source
        assert infer_source(f"{stem.format(source)}.CSV.gz".upper()) == source
    other_source = "games" if source == "stock" else "stock"
    for stem in ["{}_summary", "old-{}", "x{}", other_source + "/{}"]:
        assert infer_source(f"{stem.format(source)}.json") is None


def test_dated_and_numbered_files_are_routed_to_matching_jobs(spark, tmp_path):
    names = [
        "local.mensajes.json",
        "messages-2025-03.jsonl",
        "messages.jsonl",
        "messages_2.jsonl",
    ]
    for name in names:
        (tmp_path / name).write_text(
            f"[{make_message_json(name)}]"
            if "local" in name
            else make_message_json(name)
        )
    (tmp_path / "chats_part1.json").write_text('[{"_id": "A"}, {"_id": "B"}]')
    (tmp_path / "local.partidas.json").write_text('{"_id": "A"}')
    (tmp_path / "ledger-2024.csv").write_text("entry_id,debt\n1,10\n")
    (tmp_path / "ledger-2025.csv").write_text("debt,entry_id,note\n20,2,\n")
    export_dir = str(tmp_path)

    loaded = jobs.ingest_message_export(
        spark, export_dir, f"{export_dir}/loaded/messages"
    )["messages"]
    assert values(loaded, "message_id") == [(name,) for name in names]
    loaded = jobs.ingest_chat_export(spark, export_dir, f"{export_dir}/loaded/chats")[
        "chats"
    ]
    assert values(loaded, "chat_id", "versions") == [("A", 2), ("B", 1)]
    loaded = jobs.load_ledger_export(
        spark, export_dir, f"{export_dir}/loaded/ledger", AS_OF
    )["ledger"]
    assert values(loaded, "entry_id", "debt") == [(1, 10), (2, 20)]


def test_file_with_unknown_source_fails_job_until_mapped(spark, tmp_path):
    export_dir = tmp_path / "export"
    output_dir = str(tmp_path / "output")
    (export_dir / "old").mkdir(parents=True)
    for name in ("messages.jsonl", "msg [1] 50%.json", "old/a.jsonl", "notes.md"):
        (export_dir / name).write_text(make_message_json(name))
    with pytest.raises(
        ValueError, match=r"notes.md.*source: msg \[1\] 50%.json, old/a.jsonl"
    ):
        jobs.ingest_message_export(spark, str(export_dir), output_dir)
    with pytest.raises(ValueError, match="No source is called mail"):
        read_export(spark, str(export_dir), {"*": "mail"})

    sources = json.dumps({"msg*": "messages", "old": "messages", "*.md": None})
    options = f"--export={export_dir}", f"--output={output_dir}", f"--sources={sources}"
    cli.main(["ingest-message-export", *options])
    assert Snapshot.open(spark, output_dir)["messages"].count() == 3


def test_unknown_files_alongside_dump_table_warn_or_raise(spark, tmp_path):
    add_file_atomically(tmp_path, "dump_lines", [])
    (tmp_path / "notes.json").write_text("{}")
    with pytest.warns(UserWarning, match="notes.json"):
        read_export(spark, str(tmp_path))
    (tmp_path / "old-messages.jsonl").write_text("{}")
    with pytest.raises(ValueError, match="old-messages.jsonl"):
        read_export(spark, str(tmp_path), {"notes.json": None})


def test_export_files_are_appended_after_dump_table_lines(spark, tmp_path):
    add_file_atomically(
        tmp_path, "dump_lines", [dict(line_id=70, source="games", body="dumped")]
    )
    add_file_atomically(
        tmp_path, "stock", [dict(game_id="a stored table, not an export")]
    )
    (tmp_path / "stock.jsonl").write_text("beside")
    lines = read_export(spark, str(tmp_path))
    assert values(lines, *lines.columns) == [
        (70, "games", "dumped"),
        (71, "stock", "beside"),
    ]


@pytest.mark.parametrize(
    "name, header, line",
    [("stock.json", "", '{"qty":"%d"}\n'), ("stock.csv", "qty\n", '"%d"\n')],
)
def test_line_delimited_files_are_split_across_tasks(
    spark, settings, monkeypatch, tmp_path, name, header, line
):
    settings("spark.sql.files.maxPartitionBytes", 1000)
    (tmp_path / name).write_text(header + "".join(line % n for n in range(1, 1001)))
    captured, original_as_table = [], exports.as_table
    monkeypatch.setattr(
        exports, "as_table", lambda df: captured.append(df) or original_as_table(df)
    )
    lines = values(read_export(spark, str(tmp_path)), "line_id", "body")
    assert lines == [(n, '{"qty":"%d"}' % n) for n in range(1, 1001)]
    assert captured[0].select("block").distinct().count() > 4


def test_iso_8601_timestamps_are_parsed_in_batch_and_streaming(
    spark, settings, tmp_path
):
    settings("spark.sql.session.timeZone", "Asia/Kathmandu")
    valid = {
        "2025-03-01T10:15Z": (3, 1, 10, 15),
        "2025-03-01T10:15+02:00": (3, 1, 8, 15),
        "2025-03-01T10:15:00,5Z": (3, 1, 10, 15, 0, 500_000),
        "20250301T101500Z": (3, 1, 10, 15),
        "2025-W09-6T10-0330": (3, 1, 13, 30),
        "2025-060T10.25Z": (3, 1, 10, 15),
        "2025-02-28T24:00:00Z": (3, 1),
    }
    invalid = [
        "ayer",
        "2025-02-30T10:15Z",
        "2025-02-30T10:15:00Z",
        "2025-03-01T10:15",
        "2025-03-01",
    ]
    invalid += ["2025-W53-1T10Z", "2025-366T10Z", "2025-03-01T24:01Z", "2025-13-01T10Z"]
    lines = [
        dict(line_id=line_id, source="messages", body=make_message_json(text, text))
        for line_id, text in enumerate([*valid, *invalid])
    ]
    add_file_atomically(tmp_path, "dump_lines", lines)
    for query in (loads.ingest_message_export, streams.stream_message_ingest):
        loaded = query(spark, str(tmp_path)).filter("message_id IS NOT NULL")
        assert dict(values(loaded, "message_id", "ts")) == {
            text: datetime(2025, *parts, tzinfo=UTC) for text, parts in valid.items()
        }


def test_malformed_ledger_lines_are_quarantined_with_raw_body(spark, tmp_path):
    bodies = [
        '{"entry_id":1,"suspended":"S"}',
        '{"entry_id":',
        '{"debt":"x"}',
        '{"reduced":"?"}',
    ]
    (tmp_path / "ledger.jsonl").write_text("\n".join(bodies))
    loaded = jobs.load_ledger_export(
        spark, str(tmp_path), str(tmp_path / "_output"), AS_OF
    )
    assert values(loaded["quarantine"], "line_id", "body") == [
        (2, bodies[1]),
        (3, bodies[2]),
    ]
    assert values(loaded["ledger"], "line_id", "suspended", "bad_flag") == [
        (1, True, False),
        (4, None, True),
    ]


def to_export_value(value, data_type):
    """Recursively convert a stored value to its Extended JSON export representation."""
    if value is None or not isinstance(data_type, (ArrayType, StructType)):
        return value
    if isinstance(data_type, ArrayType):
        return [to_export_value(element, data_type.elementType) for element in value]
    if data_type.names[0].startswith("$"):
        return {
            data_type.names[0]: value if isinstance(value, str) else value.isoformat()
        }
    return {
        f.name: to_export_value(v, f.dataType)
        for f, v in zip(data_type, value.values())
    }


def write_documents(export_dir, source, rows, schema):
    documents = [to_export_value(row, StructType.fromDDL(schema)) for row in rows]
    (export_dir / f"{source}.1.json").write_text(json.dumps(documents[::2], indent=1))
    (export_dir / f"{source}.2.jsonl").write_text(
        "\n".join(map(json.dumps, documents[1::2]))
    )


def test_documents_round_trip_through_json_and_jsonl(spark, rough, tmp_path):
    tables = read_tables(rough)
    chats = [
        dict(chat_id=g["game_id"], **g["chat"]) for g in tables["games"] if g["chat"]
    ]
    write_documents(tmp_path, "messages", tables["messages"], MESSAGE_EXPORT_SCHEMA)
    write_documents(tmp_path, "chats", chats, CHAT_EXPORT_SCHEMA)
    (tmp_path / "chats.3.json").write_text('[{"_id": "cut')

    loaded = jobs.ingest_message_export(
        spark, str(tmp_path), str(tmp_path / "_messages")
    )
    assert_same_rows(loaded["messages"].drop("line_id"), tables["messages"])
    loaded = jobs.ingest_chat_export(spark, str(tmp_path), str(tmp_path / "_chats"))
    assert_same_rows(loaded["chats"].drop("line_id", "versions"), chats)
    assert values(loaded["quarantine"], "body", "outcome") == [
        ('{"_id": "cut', "UNREADABLE")
    ]


def test_documents_round_trip_through_export_and_ingest_jobs(spark, rough, tmp_path):
    tables = read_tables(rough)
    export_dir = f"{tmp_path}/export"
    jobs.export_chat_documents(spark, rough, export_dir)
    loaded = jobs.ingest_message_export(spark, export_dir, f"{tmp_path}/messages")
    assert_same_rows(loaded["messages"].drop("line_id"), tables["messages"])
    chats = [
        dict(chat_id=g["game_id"], **g["chat"]) for g in tables["games"] if g["chat"]
    ]
    loaded = jobs.ingest_chat_export(spark, export_dir, f"{tmp_path}/chats")
    assert_same_rows(loaded["chats"].drop("line_id", "versions"), chats)


def test_export_omits_nulls_and_truncates_timestamps_to_utc_millis(
    spark, settings, tmp_path
):
    settings("spark.sql.session.timeZone", "America/New_York")
    # This wall-clock time does not exist in New York because of the DST transition.
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    reports = [None, dict(ts=dst_gap_ts + timedelta(microseconds=7_999)), dict(ts=None)]
    timestamps = {
        "2025-03-09T02:30:00Z": dst_gap_ts + timedelta(microseconds=999),
        "1969-12-31T23:59:59.250Z": datetime(1969, 12, 31, 23, 59, 59, 250_900, UTC),
    }
    interactions = dict(likes=[], reports=reports)
    nested_message = dict(
        message_id="b", recipient="", content={}, interactions=interactions
    )
    state_dir = write_tables(
        tmp_path,
        messages=[dict(message_id="a"), nested_message],
        games=[
            {},
            *(
                dict(game_id=text, chat=dict(created_at=timestamps[text]))
                for text in timestamps
            ),
        ],
    )
    exported = values(
        chat.export_chat_documents(spark, state_dir), "doc_id", "date_text", "body"
    )
    expected_reports = [None, {"timestamp": {"$date": "2025-03-09T02:30:00.007Z"}}, {}]
    nested_fields = {
        "contenido": {},
        "interacciones": {"likes_usuarios": [], "denuncias": expected_reports},
    }
    assert [(doc_id, date, json.loads(body)) for doc_id, date, body in exported] == [
        *(
            (text, text, {"_id": text, "fecha_creacion": {"$date": text}})
            for text in sorted(timestamps)
        ),
        ("a", None, {"_id": {"$oid": "a"}, "destinatario_alias": None}),
        ("b", None, {"_id": {"$oid": "b"}, "destinatario_alias": ""} | nested_fields),
    ]


def test_flattened_restored_games_match_loaded_rows(spark, sample, tmp_path):
    flattened = flatten_tables(
        jobs.restore_archived_games(spark, sample, str(tmp_path), AS_OF)
    )
    loaded = jobs.load_economy_dump(spark, sample, str(tmp_path / "1-tables"), AS_OF)
    line_item_columns = ["resource_no", "qty"]
    for name, source, columns in [
        ("ledger", "ledger", None),
        ("members", "memberships", None),
        ("achievements", "achievements", None),
        ("game_resources", "catalog", None),
        ("outputs", "building_outputs", ["building_id", *line_item_columns]),
        ("legs", "trade_legs", ["trade_id", *line_item_columns, "direction"]),
    ]:
        expected = loaded[source].select(columns or "*")
        assert not expected.isEmpty()
        assert_same_rows(flattened[name].select(expected.columns), expected)
