import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard, queries
from tallyhouse.llm.jaccard import Similarity, census, join, rarity
from tallyhouse.llm.jaccard.shingles import shingle_sets
from tallyhouse.llm.jaccard.verification import (
    Spans,
    filtered_overlaps,
    suffix_overlap_bounds,
)
from tallyhouse.plans import in_task
from tallyhouse.plans.skew import TASK_ROWS_SETTING
from tests.llm.corpus import (
    ascii_lower,
    documents,
    run_reference_query,
    create_edge_case_documents,
    get_executed_plan,
    generate_words,
    collect_rows,
    split_words,
)
from tests.support import assert_same_rows


def get_shingles(text, width=5):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_links(texts, similarity=Similarity()):
    sets = [get_shingles(text, similarity.words) for text in texts]
    edges = {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= similarity.percent * union_size
        ):
            edges[i, j] = intersection_size / union_size
    return edges


def brute_force_groups(texts, similarity=Similarity()):
    component_ids = list(range(len(texts)))
    for i, j in brute_force_links(texts, similarity):
        low, high = sorted([component_ids[i], component_ids[j]])
        component_ids = [low if label == high else label for label in component_ids]
    sizes = Counter(component_ids)
    return {
        doc_id: (
            len(get_shingles(text, similarity.words)),
            component_ids[doc_id],
            sizes[component_ids[doc_id]],
        )
        for doc_id, text in enumerate(texts)
    }


def collect_groups(result_df):
    rows = result_df.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    ).collect()
    groups = {row[0]: tuple(row[1:]) for row in rows}
    assert len(groups) == len(rows)
    return groups


def generate_near_duplicates(seed, count=350):
    """Generate texts that are mostly small edits of each other, many near the similarity threshold."""
    rng = random.Random(seed)
    passage = generate_words(rng, 30)
    texts = [generate_words(rng, 60)]
    while len(texts) < count:
        words, position = list(rng.choice(texts)), rng.randrange(60)
        mutation = rng.choice(["new", "passage", "copy", "cut", "grow", "swap", "swap"])
        texts.append(
            {
                "new": generate_words(rng, rng.randint(1, 90)),
                "passage": passage + generate_words(rng, rng.randint(0, 15)),
                "copy": words,
                "cut": words[rng.randint(0, 12) :],
                "grow": words + generate_words(rng, rng.randint(1, 20)),
                "swap": words[:position]
                + generate_words(rng, rng.randint(0, 3))
                + words[position + 1 :],
            }[mutation]
        )
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(2, 50), Similarity(3, 100)]
)
def test_groups_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(similarity.percent)
    result_df = jaccard.near_duplicate_groups(documents(spark, texts), similarity)
    assert collect_groups(result_df) == brute_force_groups(texts, similarity)


def test_groups_match_brute_force_with_large_table_plans(
    spark, no_broadcasts, settings, monkeypatch
):
    settings(TASK_ROWS_SETTING, 20)
    monkeypatch.setattr(census, "_SLICE_BYTES", 2000)
    texts = generate_near_duplicates(1)
    result_df = jaccard.near_duplicate_groups(documents(spark, texts, partitions=7))
    assert collect_groups(result_df) == brute_force_groups(texts)


def test_connected_components_stay_distributed_for_small_corpus(spark, monkeypatch):
    def fail_if_called(edges):
        raise AssertionError("One task was given the whole graph.")

    monkeypatch.setattr(in_task, "label_components", fail_if_called)
    texts = generate_near_duplicates(3, count=120)
    result_df = jaccard.near_duplicate_groups(documents(spark, texts))
    assert collect_groups(result_df) == brute_force_groups(texts)


def test_isolated_texts_are_unchanged_when_buckets_share_a_partition(
    spark, monkeypatch
):
    texts_df = documents(spark, generate_near_duplicates(4)).select(
        "text", join._fingerprint()
    )
    single_bucket_rows = sorted(
        census.find_isolated_texts(texts_df, 0, Similarity()).collect()
    )
    monkeypatch.setattr(census, "_MAX_PARTITIONS", 3)
    multi_bucket_rows = sorted(
        census.find_isolated_texts(texts_df, 10**9, Similarity()).collect()
    )
    assert single_bucket_rows and multi_bucket_rows == single_bucket_rows


def test_pairs_and_membership_match_brute_force(spark):
    texts = generate_near_duplicates(2)
    edges_df, members_df = jaccard.similar_pairs(documents(spark, texts))
    canonical_ids = [texts.index(text) for text in texts]
    assert dict(members_df.collect()) == dict(enumerate(canonical_ids))
    assert sorted(edges_df.collect()) == sorted(
        (i, j, score)
        for (i, j), score in brute_force_links(texts).items()
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(40)]
    texts = [" ".join(words[: size + 4]) for size in (9, 12, 16, 22)]
    assert collect_groups(jaccard.near_duplicate_groups(documents(spark, texts))) == {
        0: (9, 0, 3),
        1: (12, 0, 3),
        2: (16, 0, 3),
        3: (22, 3, 1),
    }


def test_large_near_duplicate_group_needs_few_verifications(spark, monkeypatch):
    rng = random.Random(5)
    verified_pairs = []
    original_verify = join.verify
    base_words, texts = generate_words(rng, 150), []
    for i in range(600):
        position = rng.randrange(150)
        texts.append(
            " ".join([*base_words[:position], f"own{i}", *base_words[position + 1 :]])
        )

    def verify_spy(pairs_df, *args):
        verified_pairs.extend(pairs_df.select("low", "high").collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(join, "verify", verify_spy)
    groups = collect_groups(
        jaccard.near_duplicate_groups(documents(spark, texts + texts[:1] * 300))
    )
    assert set(groups.values()) == {(146, 0, 900)}
    assert len(set(verified_pairs)) == len(verified_pairs) < 20 * 600


def spans_of(sets):
    """Build `Spans` from a slice of a larger Arrow array, matching the input a task receives."""
    return Spans.of(
        pa.array([[7, 8], *map(sorted, sets), [0]], pa.list_(pa.int64()))[1:-1]
    )


def reference_suffix_bound(left, right, depth=3):
    if depth == 0 or not left or not right:
        return min(len(left), len(right))
    pivot = sorted(left)[len(left) // 2]
    lower = ({token for token in side if token < pivot} for side in (left, right))
    upper = ({token for token in side if token > pivot} for side in (left, right))
    return (pivot in right) + sum(
        reference_suffix_bound(*part, depth - 1) for part in (lower, upper)
    )


CANDIDATE_STRATEGY = st.tuples(
    *[st.sets(st.integers(0, 40))] * 2, st.integers(0, 40), st.integers(0, 30)
)


@given(st.lists(CANDIDATE_STRATEGY, min_size=1, max_size=8))
@settings(database=None, deadline=None)
def test_suffix_filter_has_no_false_negatives(candidates):
    pairs = [(left | {token}, right | {token}) for left, right, token, _ in candidates]
    left_spans, right_spans = map(spans_of, zip(*pairs))
    tokens, min_overlaps = np.array([candidate[2:] for candidate in candidates]).T
    bounds = suffix_overlap_bounds(left_spans, right_spans)
    overlaps = filtered_overlaps(left_spans, right_spans, tokens, min_overlaps)
    for (left, right), min_overlap, bound, overlap in zip(
        pairs, min_overlaps, bounds, overlaps, strict=True
    ):
        true_overlap = len(left & right)
        assert bound == reference_suffix_bound(left, right) >= true_overlap
        assert overlap in {true_overlap, true_overlap * (true_overlap >= min_overlap)}


def test_suffix_bound_is_low_for_mostly_disjoint_ranges():
    assert (
        suffix_overlap_bounds(spans_of([range(0, 80)]), spans_of([range(70, 150)])) < 20
    )


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    rows = collect_rows(jaccard.near_duplicate_groups(docs_df))
    assert Counter(
        (row["doc_id"], row["n_shingles"], row["component_id"]) for row in rows
    ) == (
        Counter(
            (
                row["doc_id"],
                len(get_shingles(row["text"])),
                {5: 4}.get(row["doc_id"], row["doc_id"]),
            )
            for row in collect_rows(docs_df)
        )
    )


@pytest.mark.parametrize("plan", ["settings", "no_broadcasts"])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, request, plan
):
    request.getfixturevalue(plan)
    docs_df = create_edge_case_documents(spark)
    blank_docs_df = docs_df.filter("doc_id < 3").selectExpr(
        "doc_id + 100", "* EXCEPT (doc_id)"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df.union(blank_docs_df))
    assert deduplicated_df.columns == docs_df.columns
    expected = [0, 1, 2, 3, 4, 4, *range(6, 12), None, 100, 101, 102]
    assert Counter(row["doc_id"] for row in collect_rows(deduplicated_df)) == Counter(
        expected
    )


def test_deduplication_does_not_shuffle_retained_rows(spark, tmp_path):
    texts = generate_near_duplicates(3, count=80)
    documents(spark, texts).write.parquet(f"{tmp_path}/docs")
    deduplicated_df = jaccard.drop_near_duplicates(
        spark.read.parquet(f"{tmp_path}/docs")
    )
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)
    expected_ids = {
        component_id for _, component_id, _ in brute_force_groups(texts).values()
    }
    assert sorted(row["doc_id"] for row in collect_rows(deduplicated_df)) == sorted(
        expected_ids
    )


def test_handles_empty_input(spark):
    assert jaccard.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_on_sample_data(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    expected = run_reference_query(folder, "documents", "near_duplicate_groups")
    assert_same_rows(queries.near_duplicate_groups(spark, folder), expected)


def test_shingle_hash_depends_on_every_byte_of_a_word():
    stems = ["a" * length for length in range(1, 45)]
    words = {
        f"{s[:i]}{char}{s[i + 1 :]}"
        for s in stems
        for i in range(45)
        for char in "ab\0"
    }
    row_indices, hashes = shingle_sets(
        pa.array([f"{word}\x0b{word.upper()}" for word in words]), 1
    )
    assert row_indices.tolist() == list(range(len(words))) and len(set(hashes)) == len(
        words
    )


def test_tokens_are_shared_shingles_sorted_by_ascending_frequency(spark, monkeypatch):
    monkeypatch.setattr(rarity, "_SHINGLES_PER_BUCKET", 100)
    rng = np.random.default_rng(2)
    shingles = rng.integers(2**64, size=600, dtype=np.uint64)
    sets = [np.unique(shingles[rng.zipf(1.2, size) % 600]) for size in range(40)]
    rows = [
        (node, node % 7, len(shingle_set), shingle_set.tobytes())
        for node, shingle_set in enumerate(sets)
    ]
    shingles_df = spark.createDataFrame(
        rows, "node bigint, slice bigint, size bigint, shingles binary"
    )

    counts = Counter(np.concatenate(sets).tolist())
    expected = {}
    for node, shingle_set in enumerate(sets):
        shared = [shingle for shingle in shingle_set.tolist() if counts[shingle] > 1]
        if shared and 100 * len(shared) >= 75 * len(shingle_set):
            expected[node] = sorted(
                int(3 * np.log2(counts[s])) << 56 | s >> 8 for s in shared
            )
    tokens_df = rarity.sort_tokens_by_frequency(shingles_df, Similarity()).select(
        "node", "tokens"
    )
    assert 5 < len(expected) < 35 and dict(tokens_df.collect()) == expected
