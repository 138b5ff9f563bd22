import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, expr, lit, struct

from tallyhouse.llm import token_counts
from tallyhouse.llm.token_counts import EDITS_SCHEMA, apply_edits, count_tokens
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    get_executed_plan,
    collect_rows,
)

# Fragments that cause pre-tokens to merge or split.
EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "ll",
    "the",
    " ",
    "  ",
    "\n",
    "\t",
    "1",
    "20",
    ".",
    "-",
    "é",
    "漢",
    "。",
    " ",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "\x1f", "😀", "_", "²"]), max_size=40
).map("".join)
EDITS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 70), st.integers(0, 25), TEXT_STRATEGY), max_size=8
)


def edits(*changes):
    """Build an array column of edits from (start, length, replacement) tuples."""
    return array(*(struct(*map(lit, change)) for change in changes)).cast(EDITS_SCHEMA)


@pytest.fixture(scope="module", params=[1, 6])
def editor(request, ranks):
    return token_counts._TokenTreeEditor(ranks, segment_chars=request.param)


@given(text=TEXT_STRATEGY, changes=EDITS_STRATEGY)
@settings(max_examples=400, deadline=None, database=None)
def test_incremental_count_matches_full_reencoding(editor, true_count, text, changes):
    [state] = editor.apply([text], [None], [None]).to_pylist()
    assert state["n_tokens"] == true_count(text)
    for start, length, replacement in changes:
        edit = {"start": start, "length": length, "replacement": replacement}
        [state] = editor.apply([text], [state["token_tree"]], [[edit]]).to_pylist()
        text = text[:start] + replacement + text[start + length :]
        assert (state["text"], state["n_tokens"]) == (text, true_count(text))


def test_stored_tree_limits_reencoding_to_edited_region(spark, true_count, tmp_path):
    text = "It's a long text, told twice. " * 2000
    count_tokens(documents(spark, [text])).write.parquet(f"{tmp_path}/counted")
    stored_df = spark.read.parquet(f"{tmp_path}/counted")
    edited_df = apply_edits(stored_df, edits((30_002, 2, " was")), tree="token_tree")
    [row] = collect_rows(edited_df)
    assert row["text"] == text[:30_002] + " was" + text[30_004:]
    assert (row["n_tokens_before"], row["n_tokens"]) == (
        true_count(text),
        true_count(row["text"]),
    )
    assert row["n_chars_reencoded"] < 400
    assert "Exchange" not in get_executed_plan(edited_df)


def test_stored_counts_are_reused_unless_text_changed(spark):
    counted_df = count_tokens(documents(spark, ["one two", "one two"])).withColumns(
        {
            "token_tree": col("token_tree").withField("tokens", lit([0, 77])),
            "text": expr("if(doc_id = 0, text, 'one six')"),
        }
    )
    rows = collect_by_doc_id(apply_edits(counted_df, edits(), tree="token_tree"))
    assert (rows[0]["n_tokens"], rows[1]["n_tokens"]) == (77, 2)


def test_handles_null_and_out_of_range_edits(spark, true_count):
    cases = [
        ("abc def", None, "abc def"),
        ("abc def", [None, (None, 2, "x")], "abc def"),
        ("abc def", [(3, None, "!"), (0, 1, None)], "bc! def"),
        ("abc def", [(-2, 3, ""), (99, 5, "?"), (2, -4, "-")], "bc- def?"),
        ("abc def", [(0, 2**63 - 1, "")], ""),
        (None, [(5, 1, "")], None),
        (None, [(0, 0, "new <|endoftext|>")], "new <|endoftext|>"),
    ]
    df = spark.createDataFrame(
        cases, f"text string, edits {EDITS_SCHEMA}, expected string"
    )
    for row in collect_rows(apply_edits(df)):
        assert (row["text"], row["n_tokens"]) == (
            row["expected"],
            true_count(row["expected"]),
        )


def test_handles_edge_case_documents(spark, true_count):
    docs_df = create_edge_case_documents(spark).withColumn("original", col("text"))
    rows = collect_rows(apply_edits(docs_df, edits((2, 1, "'s "))))
    assert len(rows) == docs_df.count()
    for row in rows:
        original = row["original"] or ""
        assert row["text"] == original[:2] + "'s " + original[3:]
        assert row["n_tokens_before"] == true_count(original)
        assert (row["n_tokens"], row["a.b"]) == (true_count(row["text"]), "mine")


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, [])).isEmpty()
