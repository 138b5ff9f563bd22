"""Test JSON array splitting on synthetic files, some of them deliberately malformed."""

import bz2
import gzip
import json
from random import Random

import pytest

from tallyhouse.sources import json_arrays
from tallyhouse.sources.exports import read_export
from tests.support import values

# Strings that a parser could mistake for JSON syntax if it mishandles quotes or escapes.
EDGE_CASE_STRINGS = [
    '"',
    "\\",
    '\\"',
    "},{",
    "],[",
    ",",
    ",,",
    "[",
    "}",
    "\n{",
    "ñ👋",
    '"},\n{"a":',
    " ",
]


def generate_json_value(rng, depth=0):
    kind = rng.randrange(5 if depth < 3 else 2)
    if kind == 0:
        return rng.choice([None, True, -1.5, 12])
    if kind == 1:
        return "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randint(0, 6)))
    children = [generate_json_value(rng, depth + 1) for _ in range(rng.randint(0, 4))]
    return (
        children
        if kind == 2
        else {rng.choice(EDGE_CASE_STRINGS): child for child in children}
    )


def read_elements_by_file(spark, input_dir):
    """Map each file name in the directory to the (split, text) pairs of its elements."""
    elements_df = json_arrays.read_elements(spark, [str(input_dir)])
    elements_by_file = {}
    for file, split, _, body in values(elements_df, *elements_df.columns):
        elements_by_file.setdefault(file.rpartition("/")[2], []).append((split, body))
    return elements_by_file


def test_reads_array_across_splits_regardless_of_formatting(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", 1013)
    rng = Random(5)
    array = [generate_json_value(rng) for _ in range(150)]
    array.insert(70, {"longer than three splits": '],"{,' * 700})
    layouts = {
        "packed.json": json.dumps(array, separators=(",", ":")),
        "indented.json": "﻿\n"
        + json.dumps(array, indent=1, ensure_ascii=False)
        + "\r\n",
    }
    for name, text in layouts.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "whole.json.gz").write_bytes(
        gzip.compress(layouts["packed.json"].encode())
    )
    (tmp_path / "whole.json.bz2").write_bytes(
        bz2.compress(layouts["packed.json"].encode())
    )

    elements_by_file = read_elements_by_file(spark, tmp_path)
    assert len(elements_by_file) == 4
    for name, elements in elements_by_file.items():
        assert [json.loads(body) for _, body in elements] == array
        assert name not in layouts or len({split for split, _ in elements}) > 5


def test_detects_json_format_per_file(spark, tmp_path):
    cases = [
        ("[]", []),
        (" [\n ]\n", []),
        ("\n", []),
        ("", []),
        ('[{"a": 1.50}]', ['{"a": 1.50}']),
        ('[\n{"a":1},\n{"a":2}\n]', ['{"a":1}', '{"a":2}']),
        ('{\n "a": [1,\n{}\n],\n "b": 2\n}', ['{\n "a": [1,\n{}\n],\n "b": 2\n}']),
        ('{"a":1,"b":2}\n\n  {"a":3}\n', ['{"a":1,"b":2}', '  {"a":3}']),
        ('{"a":"cut\n{"a":3}', ['{"a":"cut', '{"a":3}']),
        ('[1,2]\n{"a":3}', ["[1,2]", '{"a":3}']),
        ('[{"a":1}, {"a":2}, {"a":"cut, off', ['{"a":1}', '{"a":2}', '{"a":"cut, off']),
        ('[{"a":1},\n', ['{"a":1}', ""]),
        ('[{"a":1}\n{"a":2}, {"a":3}]', ['{"a":1}\n{"a":2}', '{"a":3}']),
    ]
    for index, (text, _) in enumerate(cases):
        (tmp_path / f"chats-{index:02d}.json").write_text(text)
    lines = values(read_export(spark, str(tmp_path)), "line_id", "body")
    assert [body for _, body in lines] == [
        body for _, bodies in cases for body in bodies
    ]


@pytest.mark.parametrize("split_bytes", [150, 10**6])
def test_missing_quote_causes_no_data_loss_or_oversized_rows(
    spark, settings, monkeypatch, tmp_path, split_bytes
):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    monkeypatch.setattr(json_arrays, "MAX_ELEMENT_BYTES", 200)
    malformed = '{"n:1},' + ",".join(f'{{"n":{number}}}' for number in range(300)) + "]"
    (tmp_path / "a.json").write_text('[{"n":0},' + malformed)
    first, *rest = (
        body for _, body in read_elements_by_file(spark, tmp_path)["a.json"]
    )
    assert first == '{"n":0}' and ",".join(rest) == malformed
    assert max(map(len, rest)) < 3 * 200
