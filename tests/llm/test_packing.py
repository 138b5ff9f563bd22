import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from tallyhouse.llm import packing, queries
from tallyhouse.llm.support.tokenizer import load_ranks, token_count
from tests.llm.corpus import (
    documents,
    create_edge_case_documents,
    generate_words,
    collect_rows,
)


def create_sized_documents(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id bigint, source string, copy_of string, size bigint"
    )


def validate_and_group_sequences(chunks, capacity, max_per_source):
    """Group chunks by sequence, checking offsets, capacity, and source and cluster limits."""
    sequences = defaultdict(list)
    for chunk in chunks:
        if chunk["sequence_id"] is not None:
            sequences[chunk["sequence_id"]].append(chunk)
    for sequence in sequences.values():
        sequence.sort(key=lambda chunk: chunk["sequence_offset"])
        used_tokens = 0
        for chunk in sequence:
            assert chunk["sequence_offset"] == used_tokens
            used_tokens += chunk["n_tokens"]
        assert used_tokens <= capacity
        for column, limit in (("source", max_per_source), ("cluster", 1)):
            counts = Counter(
                chunk[column] for chunk in sequence if chunk[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return [sequences[sequence_id] for sequence_id in sorted(sequences)]


def reference_bin_packing(
    lengths, source_masks, cluster_masks, capacity, max_per_source
):
    bins = []
    for chunk in sorted(range(len(lengths)), key=lambda chunk: -lengths[chunk]):
        feasible_bins = [
            members
            for members in bins
            if sum(lengths[other] for other in members) + lengths[chunk] <= capacity
            and sum(
                bool(source_masks[other] & source_masks[chunk]) for other in members
            )
            < max_per_source
            and not any(
                cluster_masks[other] & cluster_masks[chunk] for other in members
            )
        ]
        if feasible_bins:
            max(
                feasible_bins, key=lambda members: sum(lengths[n] for n in members)
            ).append(chunk)
        else:
            bins.append([chunk])
    return {chunk: min(members) for members in bins for chunk in members}


@pytest.mark.parametrize("seed", range(12))
def test_best_fit_packing_matches_reference(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 20) for _ in range(150)]
    source_masks = rng.choices([0, 1, 1, 1, 2, 4], k=150)
    cluster_masks = [
        1 << rng.randrange(100) if rng.random() < 0.7 else 1 for _ in lengths
    ]
    args = lengths, source_masks, cluster_masks, 30, 1 + seed % 3
    assert dict(enumerate(packing.pack_best_fit(*args)[0])) == reference_bin_packing(
        *args
    )


def test_conflicting_chunk_falls_back_to_next_best_fit(spark):
    long_docs = [(1, "a", "x", 8), (2, "b", "y", 7), (3, "c", "z", 6)]
    docs = create_sized_documents(
        spark, [*long_docs, (4, "a", "y", 2), (5, "d", "v", 2)]
    )
    packed_df = packing.pack_sequences(
        docs, "size", capacity=10, max_per_source=1, cluster="copy_of", order=["doc_id"]
    )
    sequences = validate_and_group_sequences(collect_rows(packed_df), 10, 1)
    assert [[chunk["doc_id"] for chunk in sequence] for sequence in sequences] == [
        [1, 5],
        [2],
        [3, 4],
    ]


def test_splits_only_documents_exceeding_capacity(spark):
    docs = create_sized_documents(
        spark, [(n, None, None, size) for n, size in enumerate([25, 10, 0, None, -3])]
    )
    chunks = collect_rows(
        packing.pack_sequences(docs, "size", capacity=10, cluster="copy_of")
    )
    assert sorted(
        (chunk["doc_id"], chunk["token_start"], chunk["n_tokens"]) for chunk in chunks
    ) == [
        (0, 0, 10),
        (0, 10, 10),
        (0, 20, 5),
        (1, 0, 10),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]
    assert all(
        (chunk["sequence_id"] is None) == (chunk["n_tokens"] == 0) for chunk in chunks
    )


def test_packs_skewed_data_across_pools_independently_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.choice("aaaabcdefghi"),
            "hot" if n % 3 == 0 else str(n),
            rng.randint(1, 140),
        )
        for n in range(1500)
    ]
    packings = [
        collect_rows(
            packing.pack_sequences(
                docs, "size", capacity=128, cluster="copy_of", pool_size=200
            )
        )
        for docs in (
            create_sized_documents(spark, rows),
            create_sized_documents(spark, rows[::-1]).repartition(5),
        )
    ]
    sequences = validate_and_group_sequences(packings[0], 128, 2)
    assert sequences == validate_and_group_sequences(packings[1], 128, 2)
    total_tokens = sum(size for *_, size in rows)
    assert sum(chunk["n_tokens"] for chunk in packings[0]) == total_tokens
    assert total_tokens / (128 * len(sequences)) > 0.9


def test_handles_edge_case_rows(spark, true_count):
    docs = create_edge_case_documents(spark)
    chunks = collect_rows(
        packing.pack_sequences(docs, token_count("text", load_ranks(spark)))
    )
    validate_and_group_sequences(chunks, 2048, 2)
    packed_counts = Counter()
    expected_counts = Counter()
    for chunk in chunks:
        packed_counts[chunk["doc_id"]] += chunk["n_tokens"]
    for row in collect_rows(docs):
        expected_counts[row["doc_id"]] += true_count(row["text"])
    assert dict(packed_counts) == dict(expected_counts)


def test_handles_empty_input(spark):
    assert packing.pack_sequences(documents(spark, []), length("text")).isEmpty()


def test_near_duplicates_never_share_a_sequence_regardless_of_doc_id(
    spark, tmp_path, true_count
):
    original, unrelated = (
        " ".join(generate_words(random.Random(seed), 80)) for seed in (1, 2)
    )
    texts = [
        original,
        original,
        f"{original} again",
        f"{original} once more",
        unrelated,
        " ",
        " ",
        None,
    ]
    docs = documents(spark, texts, [1, 2, None, 3, 3, 4, 5, 6], "abcdefgh")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    chunks = collect_rows(queries.packed_sequences(spark, str(tmp_path)))
    chunks.sort(key=lambda chunk: chunk["source"])
    assert [chunk["n_tokens"] for chunk in chunks] == list(map(true_count, texts))
    sequence_ids = [chunk["sequence_id"] for chunk in chunks]
    assert (
        len(set(sequence_ids[:4]))
        == len(validate_and_group_sequences(chunks, 2048, 2))
        == 4
    )
    assert sequence_ids[5] != sequence_ids[6]


def test_packs_all_sample_tokens_with_high_utilisation(spark, sample, true_count):
    chunks = collect_rows(queries.packed_sequences(spark, sample))
    docs = collect_rows(queries.read_table(spark, sample, "documents"))
    total_tokens = sum(true_count(row["text"]) for row in docs)
    assert sum(chunk["n_tokens"] for chunk in chunks) == total_tokens
    assert (
        total_tokens / (2048 * len(validate_and_group_sequences(chunks, 2048, 2)))
        > 0.98
    )
