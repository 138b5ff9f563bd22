import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from tallyhouse.llm import filter_audit, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    get_executed_plan,
    collect_rows,
    split_words,
)
from tests.support import assert_same_rows, run_duckdb_query


def reference_filter_audit(rows, orders):
    """Compute the expected audit by applying the filters directly to the rows in each order."""
    steps, total_removed = [], Counter()
    for part in {row["part"] or "" for row in rows}:
        part_rows = [row for row in rows if (row["part"] or "") == part]
        for order in orders:
            remaining = part_rows
            for step, name in enumerate(order, 1):
                failures = [row for row in part_rows if row[name]]
                unique_failures = [
                    row for row in failures if sum(bool(row[f]) for f in order) == 1
                ]
                removed = [row for row in remaining if row[name]]
                remaining = [row for row in remaining if not row[name]]
                total_removed[part, name] += len(removed)
                steps.append(
                    dict(
                        part=part,
                        filter_order=list(order),
                        step=step,
                        filter=name,
                        kept=len(remaining),
                        removed=len(removed),
                        redundant=len(failures) - len(removed),
                        unique_fails=len(unique_failures),
                        tokens_lost=sum(row["mask"] or 0 for row in removed),
                    )
                )
    return [
        step | dict(shapley=total_removed[step["part"], step["filter"]])
        for step in steps
    ]


@pytest.mark.parametrize(
    "names, orders",
    [("a", None), ("abcd", None), ("abc", [("c", "a", "b"), ("b", "c", "a")])],
)
def test_audit_matches_reference_for_every_filter_order(spark, names, orders):
    rng = random.Random(1)
    rows = [
        dict(
            part=rng.choice(["hot", "hot", "b", "", None]),
            mask=rng.choice([None, 3, 2**54]),
        )
        | {name: rng.choice([True, False, False, None]) for name in "abcd"}
        for _ in range(400)
    ]
    audit_df = filter_audit.audit_filters(
        spark.createDataFrame(rows),
        {name: col(name) for name in names},
        part="part",
        losses={"tokens_lost": col("mask")},
        orders=orders,
    )
    assert_same_rows(
        audit_df, reference_filter_audit(rows, orders or list(permutations(names)))
    )


def test_identical_filters_have_equal_shapley_values(spark):
    filters = {
        "odd": expr("id % 2 = 1"),
        "same": expr("id % 2 = 1"),
        "none": lit(False),
    }
    rows = collect_rows(filter_audit.audit_filters(spark.range(10), filters))
    assert {(row["filter"], row["shapley"], row["unique_fails"]) for row in rows} == {
        ("odd", 15, 0),
        ("same", 15, 0),
        ("none", 0, 0),
    }


def test_text_metrics_handle_edge_cases_and_preserve_other_columns(spark):
    rows = collect_rows(
        filter_audit.add_text_metrics(create_edge_case_documents(spark))
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    for row in rows:
        text = row["text"] or ""
        words = split_words(row["text"])
        assert (row["n_words"], row["n_distinct_words"]) == (
            len(words),
            len(set(words)),
        )
        assert row["n_code_points"] == len(text)
        assert row["n_capitals"] == len(re.findall("[A-Z]", text))
        assert row["a.b"] == row["count"] == "mine"


def test_flags_duplicate_only_if_a_smaller_id_has_the_same_text(spark):
    docs_df = documents(
        spark, ["a", "a", "a", "a", "A", None, ""], ids=[5, 2, 2, None, 9, 7, 8]
    )
    flagged_df = filter_audit.flag_duplicates(
        docs_df.withColumn("digest", filter_audit.text_digest())
    )
    assert Counter(
        (row["doc_id"], row["is_copy"]) for row in collect_rows(flagged_df)
    ) == Counter(
        [
            (5, True),
            (2, False),
            (2, False),
            (None, False),
            (9, False),
            (7, False),
            (8, True),
        ]
    )


def test_flag_duplicates_joins_on_digest_and_doc_id_to_avoid_skew(spark, no_broadcasts):
    docs_df = spark.range(100).selectExpr("id AS doc_id", "id % 2 AS digest")
    assert re.search(
        r"SortMergeJoin \[digest#\w+, doc_id",
        get_executed_plan(filter_audit.flag_duplicates(docs_df)),
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    empty_df = documents(spark, [])
    filters = {"short": expr("n_chars < 5")}
    assert filter_audit.audit_filters(empty_df, filters).isEmpty()
    for kwargs in ({"orders": [["other"]]}, {"losses": {"kept": lit(1)}}):
        with pytest.raises(ValueError):
            filter_audit.audit_filters(empty_df, filters, **kwargs)


def test_query_matches_reference_sql_at_filter_boundaries(spark, tmp_path):
    words = [f"w{i}" for i in range(200)]
    boundary_cases = [
        words,
        words[:199],
        words[:100] * 2,
        words[:100] * 2 + ["w0"],
        [*words, "a|b"],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "ABC" + "é" * 97,
        "ABC" + "é" * 96,
        *EDGE_CASE_TEXTS,
    ] * 2
    langs = [("en", None, "", "es")[i % 4] for i in range(len(texts))]
    documents(spark, texts, langs=langs).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, (1, 0, None)[doc_id % 3], doc_id % 2) for doc_id in range(2, 60)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    expected = run_duckdb_query(tmp_path, queries.get_query_sql("filter_interactions"))
    assert len(expected) == 3 * 120 * 5
    assert_same_rows(queries.filter_interactions(spark, str(tmp_path)), expected)


def test_query_matches_reference_sql_on_sample_data(spark, sample):
    expected = run_duckdb_query(sample, queries.get_query_sql("filter_interactions"))
    result_df = queries.filter_interactions(spark, sample)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


def test_order_cost_weights_each_filter_by_rows_evaluated(spark):
    divisors = dict(even=2, third=3, also_third=3)
    costs = dict(even=5, third=0.1, also_third=0.1)
    filters = {name: col("id") % divisor == 0 for name, divisor in divisors.items()}

    def compute_expected_cost(order):
        remaining, total = range(60), 0
        for name in order:
            total += costs[name] * len(remaining)
            remaining = [row_id for row_id in remaining if row_id % divisors[name]]
        return round(total, 6)

    audit_df = filter_audit.audit_filters(spark.range(60), filters)
    rows = collect_rows(
        filter_audit.compute_order_costs(audit_df, costs).orderBy("cost")
    )
    assert [row["rank"] for row in rows] == [1, 1, 3, 3, 5, 5]
    assert all(
        row["cost"] == compute_expected_cost(row["filter_order"]) for row in rows
    )
    assert filter_audit.compute_order_costs(audit_df.limit(0), costs).isEmpty()
    with pytest.raises(PySparkException, match="the filter even"):
        filter_audit.compute_order_costs(
            audit_df, dict(third=1, also_third=1)
        ).collect()
