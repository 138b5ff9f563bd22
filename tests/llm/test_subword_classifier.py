import random
from collections import Counter
from dataclasses import replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyhouse.llm import queries, subword_classifier
from tallyhouse.llm.subword_classifier import (
    Features,
    SubwordClassifier,
    SubwordConfig,
    fit_classifier,
    score_quality,
)
from tallyhouse.llm.support import arrays
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_words,
    collect_rows,
    split_words,
)

SMALL_SUBWORD_CONFIG = SubwordConfig(buckets=5000, dimensions=4, gram_lengths=(2, 3, 5))
SHORT_TEXTS = [*EDGE_CASE_TEXTS[:10], "a", "ab a ab"]


def reference_buckets(text, config):
    """Return the hash bucket of each feature in the text, computed word by word."""

    def mix_hash(value):
        return int(arrays.splitmix64(np.array([value % 2**64], np.uint64))[0])

    def combine_hashes(values):
        return reduce(lambda acc, value: mix_hash(acc) + value, values)

    words = split_words(text)
    word_hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
    char_ngram_hashes = [
        combine_hashes(map(ord, f" {word} "[start : start + length]))
        for word in words
        for length in config.gram_lengths
        for start in range(len(word) + 3 - length)
    ]
    bigram_hashes = [
        combine_hashes(pair) if pair[0] != pair[1] else 0
        for pair in pairwise(word_hashes)
    ]
    hashes = [*word_hashes, *char_ngram_hashes, *bigram_hashes]
    return [
        0,
        *(
            1 + ((mix_hash(value) >> 33) * (config.buckets - 1) >> 31)
            for value in hashes
        ),
    ]


def create_random_model():
    rng = np.random.default_rng(0)
    shapes = (
        (SMALL_SUBWORD_CONFIG.buckets, SMALL_SUBWORD_CONFIG.dimensions),
        (SMALL_SUBWORD_CONFIG.dimensions, 2),
        2,
    )
    return SubwordClassifier(
        SMALL_SUBWORD_CONFIG, *(rng.normal(size=shape) for shape in shapes)
    )


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, quality int")


def test_score_is_softmax_of_mean_embedding_logits(spark):
    model = create_random_model()
    for row in collect_rows(score_quality(documents(spark, SHORT_TEXTS), model)):
        mean_embedding = model.vectors[
            reference_buckets(row["text"], SMALL_SUBWORD_CONFIG)
        ].mean(axis=0)
        exp_negative, exp_positive = np.exp(mean_embedding @ model.weights + model.bias)
        assert row["embedding"] == pytest.approx(mean_embedding, abs=1e-6)
        assert row["score"] == pytest.approx(
            exp_positive / (exp_negative + exp_positive)
        )


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    docs = documents(spark, SHORT_TEXTS)
    model = fit_classifier(
        docs, create_labels_df(spark, [(3, 0), (4, 1), (11, 1)]), steps=50
    )
    subword_classifier.save_classifier(spark, model, f"{tmp_path}/model")
    loaded_model = subword_classifier.load_classifier(spark, f"{tmp_path}/model")
    assert loaded_model.subwords == model.subwords
    assert loaded_model.vectors.tobytes() == model.vectors.tobytes()
    assert collect_by_doc_id(score_quality(docs, loaded_model)) == collect_by_doc_id(
        score_quality(docs, model)
    )


def test_training_features_match_reference():
    row_indices, buckets, frequencies = Features.of(
        arrays.plain(pa.array(SHORT_TEXTS)), SMALL_SUBWORD_CONFIG
    ).shares()
    for i, text in enumerate(SHORT_TEXTS):
        expected = Counter(reference_buckets(text, SMALL_SUBWORD_CONFIG))
        actual = dict(
            zip(
                buckets[row_indices == i].tolist(),
                frequencies[row_indices == i] * expected.total(),
            )
        )
        assert actual == pytest.approx(expected)


def test_sgd_step_matches_numerical_log_loss_gradient():
    initial_model = create_random_model()
    updated_model = create_random_model()
    buckets = np.array([3, 8, 40])
    frequencies = np.array([0.5, 0.3, 0.2])
    learning_rate = 0.01
    updated_model.learn(buckets, frequencies, 1, learning_rate)

    def log_loss(model):
        return -np.log(model.probabilities(frequencies @ model.vectors[buckets])[1])

    for name, index, scale in [
        ("vectors", (8, 2), 1 / (frequencies @ frequencies)),
        ("vectors", (9, 2), 1),
        ("weights", (1, 0), 1),
        ("bias", 1, 1),
    ]:
        perturbed = getattr(initial_model, name).copy()
        perturbed[index] += 1e-6
        gradient = (
            log_loss(replace(initial_model, **{name: perturbed}))
            - log_loss(initial_model)
        ) / 1e-6
        delta = (
            getattr(updated_model, name)[index] - getattr(initial_model, name)[index]
        )
        assert delta == pytest.approx(-learning_rate * scale * gradient, rel=1e-4)


@pytest.fixture(scope="module")
def spammed():
    """Generate texts that each contain unique words; every fifth text gives them a spam suffix."""
    rng = random.Random(4)

    def generate_text(is_spam):
        words = generate_words(rng, rng.randint(30, 300))
        suffix = "xqz" if is_spam else ""
        return " ".join(
            f"{w}{rng.getrandbits(30)}{suffix}" if len(w) == 2 else w for w in words
        )

    return [generate_text(doc_id % 5 == 0) for doc_id in range(300)]


def test_model_generalises_to_unseen_words_and_is_independent_of_partitioning(
    spark, spammed
):
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)]
    )
    model, repartitioned_model = (
        fit_classifier(
            documents(spark, spammed, partitions=num_partitions), labels_df, steps=3000
        )
        for num_partitions in (1, 5)
    )
    assert np.array_equal(model.vectors, repartitioned_model.vectors)
    rows = collect_by_doc_id(score_quality(documents(spark, spammed), model))
    assert all(
        rows[doc_id]["predicted"] == (doc_id % 5 > 0) for doc_id in range(200, 300)
    )


@pytest.mark.parametrize("max_rows, max_bytes", [(40, 10**9), (1000, 20_000)])
def test_training_sample_respects_size_limits_without_truncating_texts(
    spark, spammed, max_rows, max_bytes
):
    docs = documents(spark, spammed + spammed[:1] * 150, ids=[*range(300), *[0] * 150])
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(300)])
    sample_df = subword_classifier._sample_training_data(
        docs, labels_df, "quality", max_rows, max_bytes, 0
    )
    texts = [row["text"] for row in collect_rows(sample_df)]
    assert 5 < len(texts) <= max_rows and sum(map(len, texts)) <= max_bytes
    assert set(texts) <= set(spammed)


def test_handles_edge_case_rows_and_labels(spark):
    docs = create_edge_case_documents(spark)
    labels = [
        (0, 0),
        (3, 1),
        (3, 0),
        (4, 1),
        (5, None),
        (6, 7),
        (11, 1),
        (99, 1),
        (None, 1),
    ]
    model = fit_classifier(docs, create_labels_df(spark, labels), steps=200)
    rows = collect_rows(score_quality(docs, model))
    assert len(rows) == docs.count()
    assert all(0 <= row["score"] <= 1 and row["a.b"] == "mine" for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    assert len({row["score"] for row in rows if not split_words(row["text"])}) == 1
    assert all(row["score"] < 0.5 for row in rows if row["doc_id"] == 3)


def test_untrained_model_scores_one_half_and_threshold_is_inclusive(spark):
    empty_df = documents(spark, [])
    model = fit_classifier(empty_df, create_labels_df(spark, []))
    assert score_quality(empty_df, model).isEmpty()
    [row] = collect_rows(score_quality(documents(spark, ["any"]), model, threshold=0.5))
    assert (row["score"], row["predicted"]) == (0.5, 1)


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels_df = queries.read_table(spark, sample, "labels")
    rows = collect_rows(
        queries.quality_scores(spark, sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert np.mean([row["predicted"] == row["quality"] for row in rows]) > 0.95
