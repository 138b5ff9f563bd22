import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import mixing, packing
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_words,
    collect_rows,
)

FOOTER = "Subscribe to our letter."
TOXIC_DOC_IDS = range(0, 600, 10)
NEAR_DUPLICATE_TO_ORIGINAL = {doc_id + 2: doc_id for doc_id in range(1, 200, 10)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus with a synthetic toxic term, a footer, near-duplicates and a dominant source."""
    rng = random.Random(11)
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        " ".join(generate_words(rng, rng.randint(80, 200))) + "." for _ in range(600)
    ]
    for duplicate_id, original_id in NEAR_DUPLICATE_TO_ORIGINAL.items():
        texts[duplicate_id] = texts[original_id] + " Reposted."
    for doc_id in TOXIC_DOC_IDS:
        texts[doc_id] += " You zorgling."
    texts = [
        f"{text}\n{FOOTER}" if doc_id % 4 == 1 else text
        for doc_id, text in enumerate(texts)
    ]
    sources = rng.choices(["hot", "b", "c"], [4, 1, 1], k=600)
    documents(spark, texts, sources=sources).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(400)]
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def output(spark, folder):
    corpus_pipeline.run(spark, folder, f"{folder}/stages")
    return f"{folder}/stages"


def read_stage_rows(output_dir, stage):
    """Read a stage's output rows in file order."""
    files = sorted(Path(output_dir, stage).glob("*.parquet"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def read_stage_ids(output_dir, stage):
    return sorted(row["doc_id"] for row in read_stage_rows(output_dir, stage))


def test_removes_only_toxic_documents(output):
    assert read_stage_ids(output, "toxicity") == [
        doc_id for doc_id in range(600) if doc_id not in TOXIC_DOC_IDS
    ]


def test_removes_footer_and_updates_n_chars(output):
    before = {row["doc_id"]: row["text"] for row in read_stage_rows(output, "toxicity")}
    after = {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in read_stage_rows(output, "line_dedup")
    }
    expected_texts = {
        doc_id: text.removesuffix(f"\n{FOOTER}") for doc_id, text in before.items()
    }
    assert after == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }


def test_keeps_one_document_per_near_duplicate_cluster(output):
    assert read_stage_ids(output, "jaccard_join") == sorted(
        {*read_stage_ids(output, "line_dedup")} - {*NEAR_DUPLICATE_TO_ORIGINAL}
    )


def test_keeps_one_intact_copy_of_heavily_duplicated_text(spark, folder):
    rng = random.Random(12)
    bodies = [" ".join(generate_words(rng, 40)) for _ in range(60)]
    texts = [f"{body}\n{FOOTER}" for body in bodies + bodies[:1] * 30]
    docs = documents(spark, texts, sources=["web"] * len(texts))
    cleaned_df = corpus_pipeline.drop_boilerplate_lines(spark, docs, folder)
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, cleaned_df, folder)
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == list(
        enumerate(bodies)
    )


def test_keeps_one_intact_near_duplicate_and_no_fragments(spark, folder):
    rng = random.Random(13)
    texts = []
    sources = []
    expected = {}
    for source, num_copies, num_docs in [("large", 30, 1000), ("small", 2, 50)]:
        article = "\n".join(" ".join(generate_words(rng, 10)) for _ in range(30))
        for i in range(num_docs):
            body = (
                f"{article}\nrev {i}"
                if i < num_copies
                else " ".join(generate_words(rng, 40))
            )
            if not 0 < i < num_copies:
                expected[len(texts)] = body
            texts.append(f"{body}\n{FOOTER}")
            sources.append(source)
    docs = documents(spark, texts, sources=sources)
    cleaned_df = corpus_pipeline.drop_boilerplate_lines(spark, docs, folder)
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, cleaned_df, folder)
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == expected


def test_mixing_downsamples_dominant_source_and_writes_in_slot_order(spark, output):
    before, after = (
        Counter(row["source"] for row in read_stage_rows(output, stage))
        for stage in ("jaccard_join", "source_mixing")
    )
    assert (after["b"], after["c"]) == (before["b"], before["c"])
    assert after["hot"] < 0.8 * before["hot"]
    schedule = collect_by_doc_id(
        mixing.mix_sources(spark.read.parquet(f"{output}/jaccard_join"))
    )
    slots = [
        schedule[row["doc_id"]]["slot"]
        for row in read_stage_rows(output, "source_mixing")
    ]
    assert slots == sorted(slots)


def test_packs_all_tokens_from_mixing_stage(output, true_count):
    mixed_rows = read_stage_rows(output, "source_mixing")
    chunks = read_stage_rows(output, "best_fit_packing")
    assert sorted((chunk["doc_id"], chunk["n_tokens"]) for chunk in chunks) == sorted(
        (row["doc_id"], true_count(row["text"])) for row in mixed_rows
    )


def test_sequence_ids_follow_file_order_across_pools(spark, output):
    mixed_df = spark.read.parquet(f"{output}/source_mixing")
    sort_keys = packing.file_order_keys()
    chunks = collect_by_doc_id(
        packing.pack_sequences(mixed_df, "n_chars", order=sort_keys, pool_size=20)
    )
    sequence_ids = [
        chunks[row["doc_id"]]["sequence_id"]
        for row in read_stage_rows(output, "source_mixing")
    ]
    pools = [
        sequence_ids[start : start + 20] for start in range(0, len(sequence_ids), 20)
    ]
    assert all(max(earlier) < min(later) for earlier, later in pairwise(pools))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, tmp_path, name, stage
):
    docs = create_edge_case_documents(spark)
    result_df = stage(spark, docs, folder)
    rows = collect_rows(result_df)
    assert rows
    if name != "best_fit_packing":
        assert result_df.dtypes == docs.dtypes
        assert (
            {row["score"] for row in rows} == {row["slot"] for row in rows} == {"mine"}
        )
    if name in ("toxicity", "line_dedup"):
        assert Counter(map(str, rows)) == Counter(map(str, collect_rows(docs)))
    stage(spark, docs.limit(0), folder).write.parquet(f"{tmp_path}/empty")
    assert spark.read.parquet(f"{tmp_path}/empty").isEmpty()
