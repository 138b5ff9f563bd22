import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import mixing, pfair, queries
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    collect_rows,
)


def assert_proportional(scheduled_sources, weights):
    """Assert that each source is less than one block from its exact share after every slot."""
    block_counts = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(scheduled_sources, 1):
        block_counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(block_counts[name] - Fraction(weight * num_slots, total_weight)) < 1
            )


def create_single_block_documents(spark, **doc_counts):
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    return documents(spark, ["ten bytes."] * len(sources), sources=sources)


def reference_schedule(shares, num_slots):
    """Yield the (source, block) for each slot by scanning every source's next block."""
    weights = [Fraction(share, sum(shares)) for share in shares]
    block_counts = [0] * len(shares)
    for slot in range(num_slots):
        _, source = min(
            (math.ceil((block_counts[source] + 1) / weight), source)
            for source, weight in enumerate(weights)
            if math.floor(block_counts[source] / weight) <= slot
        )
        yield source, block_counts[source]
        block_counts[source] += 1


def compute_max_deviation(rows, size_fn):
    """Return the maximum byte deviation of any source from its share over all prefixes of the mix."""
    sizes = np.array([size_fn(row) for row in rows])
    sources = np.array([r["source"] for r in rows])
    weights = {row["source"]: row["weight"] for row in rows}
    return max(
        np.abs((sizes * (sources == source)).cumsum() - weight * sizes.cumsum()).max()
        for source, weight in weights.items()
    )


@given(
    st.lists(st.sampled_from([1, 2, 3, 7, 20, 61]), min_size=1, max_size=12),
    st.integers(1, 40),
)
@settings(database=None, deadline=None)
def test_range_partitioned_schedule_matches_sequential_reference(shares, range_size):
    weights, low_points, schedule = pfair.Weights(shares), {}, []
    for start in range(0, 150, range_size):
        low_points |= zip(*weights.low_points(max(start - range_size, 0), start))
        pending = weights.waiting(
            start, np.array(list(low_points)), np.array(list(low_points.values()))
        )
        schedule += [
            assignment[:2]
            for assignment in weights.serve(pending, start, start + range_size)
        ]
    assert schedule == list(reference_schedule(shares, len(schedule)))
    assert_proportional([source for source, _ in schedule], dict(enumerate(shares)))


def test_distributed_schedule_propagates_low_points_to_later_ranges(spark, monkeypatch):
    monkeypatch.setattr(pfair, "_SLOTS_PER_RANGE", 1)
    monkeypatch.setattr(pfair, "_MAX_PARTITIONS", 4)
    shares = [share * 10**20 + 1 for share in (1, 300, 2, 41, 1, 170, 5, 3)] + [1]
    schedule_df = (
        pfair.build_schedule(spark, shares, 1200)
        .orderBy("slot")
        .select("source_no", "block")
    )
    assert list(map(tuple, schedule_df.collect())) == list(
        reference_schedule(shares, 1200)
    )


def test_long_period_schedule_stays_proportional_over_many_blocks(spark):
    shares = [5_000_003, 3_000_001, 10]
    slots = np.arange(1, 900_001)
    schedule = pfair.build_schedule(spark, shares, len(slots)).toArrow().sort_by("slot")
    for source, share in enumerate(shares):
        cumulative_blocks = (schedule["source_no"].to_numpy() == source).cumsum()
        assert np.abs(cumulative_blocks * sum(shares) - slots * share).max() < sum(
            shares
        )


def test_schedule_matches_hand_computed_example(spark):
    docs = create_single_block_documents(spark, a=9, b=3)
    mixed_df = mixing.mix_sources(docs, {"a": 0.6, "b": 0.4}, block_bytes=10)
    rows = collect_rows(mixing.sort_by_mix_order(mixed_df))
    assert [
        (row["slot"], row["source"], row["release"], row["deadline"]) for row in rows
    ] == [
        (0, "a", 0, 2),
        (1, "b", 0, 3),
        (2, "a", 1, 4),
        (3, "a", 3, 5),
        (4, "b", 2, 5),
        (5, "a", 5, 7),
        (6, "b", 5, 8),
    ]
    assert mixed_df.count() == 12


def test_limits_dominant_source_to_its_weight(spark, fine_slices):
    docs = create_single_block_documents(spark, hot=900, b=300, c=100, unwanted=20)
    weights = {"hot": 3, "b": 3, "c": 1}
    mixed_df = mixing.mix_sources(docs, weights | {"absent": 5}, block_bytes=10)
    rows = collect_rows(mixing.sort_by_mix_order(mixed_df))
    assert [row["slot"] for row in rows] == list(range(700))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert_proportional([row["source"] for row in rows], weights)


def test_document_offsets_are_contiguous_and_independent_of_partitioning(
    spark, fine_slices
):
    rng = random.Random(6)
    texts = ["é" * rng.randint(1, 200) for _ in range(500)]
    sources = rng.choices("aaab", k=500)
    baseline, repartitioned, reseeded = (
        collect_by_doc_id(mixing.mix_sources(docs, block_bytes=64, seed=seed))
        for num_partitions, seed in ((1, 0), (7, 0), (7, 1))
        for docs in [
            documents(spark, texts, sources=sources, partitions=num_partitions)
        ]
    )
    assert baseline == repartitioned != reseeded
    end_offsets = Counter()
    for row in sorted(
        baseline.values(), key=lambda row: (row["block"], row["block_offset"])
    ):
        assert 64 * row["block"] + row["block_offset"] == end_offsets[row["source"]]
        end_offsets[row["source"]] += len(row["text"].encode())


def test_balanced_weights_exhaust_small_sources_and_cap_large_ones():
    block_counts = {"hot": 700, "b": 250, None: 49, "tiny": 1}
    assert mixing.compute_balanced_weights(block_counts, 0.5) == {
        "hot": 225,
        "b": 225,
        None: 49,
        "tiny": 1,
    }
    assert mixing.compute_balanced_weights(block_counts, 1) == block_counts


def test_integer_weights_preserve_exact_ratios():
    assert mixing.to_integer_weights([Fraction(1, 3), Fraction(1, 6), 0.5]) == [2, 1, 3]
    assert mixing.to_integer_weights([10**12 + 1, 0.1, 1e-9]) == [
        10**21 + 10**9,
        10**8,
        1,
    ]


def test_spans_of_edge_case_rows_cover_every_byte_once(spark, no_broadcasts):
    docs = create_edge_case_documents(spark)
    rows = collect_rows(mixing.mix_blocks(docs, budget=1, block_bytes=20_000))
    assert Counter(row["doc_id"] for row in rows if row["byte_start"] == 0) == Counter(
        row["doc_id"] for row in collect_rows(docs)
    )
    end_offsets = Counter()
    for row in sorted(
        rows, key=lambda row: (row["block"], row["block_offset"], row["n_bytes"])
    ):
        assert 20_000 * row["block"] + row["block_offset"] == end_offsets[row["source"]]
        end_offsets[row["source"]] += row["n_bytes"]
        is_last_span = row["byte_start"] + row["n_bytes"] == len(
            (row["text"] or "").encode()
        )
        assert (is_last_span or end_offsets[row["source"]] % 20_000 == 0) and row[
            "offset"
        ] == "mine"
    for row in rows:
        assert (row["slot"] is not None) == (
            row["block"] < end_offsets[row["source"]] // 20_000
        )
    assert mixing.mix_blocks(docs.limit(0)).isEmpty()


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    rows = collect_rows(mixing.mix_sources(docs, budget=1))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row["doc_id"] for row in collect_rows(docs)
    )
    assert len({(row["slot"], row["block_offset"]) for row in rows}) == len(rows)
    assert all(
        row["slot"] is not None and row["a.b"] == row["row"] == "mine" for row in rows
    )


def test_handles_empty_input_and_non_positive_weights(spark):
    assert mixing.mix_sources(documents(spark, [])).isEmpty()
    assert mixing.sort_by_mix_order(
        mixing.mix_sources(create_single_block_documents(spark, a=2), {"a": 0})
    ).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mixing.mix_sources(create_single_block_documents(spark, a=2), {"a": -1})


@pytest.mark.parametrize("scale, most", [("sf0.01", 0.9), ("sf0.1", 0.95)])
def test_byte_deviation_stays_within_one_block_on_sample_data(
    spark, data_dir, scale, most
):
    sample_dir = str(data_dir / scale)
    spans_df = queries.source_mix(spark, sample_dir)
    rows = collect_rows(spans_df)
    scheduled_rows = collect_rows(mixing.sort_by_mix_order(spans_df))
    input_count = queries.read_table(spark, sample_dir, "documents").count()
    assert len({row["doc_id"] for row in rows}) == input_count
    assert 0.7 < len(scheduled_rows) / len(rows) < most
    assert all(
        row["release"] <= row["slot"] < row["deadline"] for row in scheduled_rows
    )
    blocks = {(row["slot"], row["source"], row["block"]) for row in scheduled_rows}
    assert len(blocks) == len({row["slot"] for row in scheduled_rows})
    assert compute_max_deviation(scheduled_rows, lambda row: row["n_bytes"]) < 4096


def test_unsplit_documents_stay_within_relaxed_deviation_bound(spark):
    rng = random.Random(8)
    texts = ["x" * rng.randint(1, 300) for _ in range(2000)]
    docs = documents(spark, texts, sources=rng.choices("abc", k=2000))
    mixed_df = mixing.mix_sources(docs, dict.fromkeys("abc", 1), block_bytes=100)
    rows = collect_rows(mixing.sort_by_mix_order(mixed_df))
    assert compute_max_deviation(rows, lambda row: len(row["text"])) < 2 * (100 + 300)
