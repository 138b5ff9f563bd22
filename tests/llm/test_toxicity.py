import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.support.arrays import hash_values
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    get_executed_plan,
    generate_words,
    collect_rows,
)

# Synthetic insults that share a stem.
INSULTS = ["zorgling", "zorgish", "zorgard", "zorgy"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        sentences = [generate_words(rng, 8) for _ in range(rng.randint(2, 12))]
        if doc_id % 4 == 0:
            rng.choice(sentences).insert(3, rng.choice(INSULTS))
        texts.append(" ".join(" ".join(sentence) + "." for sentence in sentences))
    return documents(spark, texts), create_labels_df(
        spark, [(n, int(n % 4 == 0)) for n in range(400)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.fit_toxicity(*corpus)


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    fixed_model = toxicity.ToxicityModel(
        hash_values(pa.array(["bad"])), np.array([3.0]), -2.0
    )
    text = "All is well. So BAD, bad!\nNot 3.5 bad"
    [row] = collect_rows(toxicity.score_toxicity(documents(spark, [text]), fixed_model))
    probabilities = [1 / (1 + math.exp(-logit)) for logit in (-2, 4, 1)]
    assert row["score"] == pytest.approx(1 - math.prod(1 - p for p in probabilities))
    assert row["n_sentences"] == 3
    assert [(s["text"], s["score"]) for s in row["offending"]] == [
        ("So BAD, bad!", pytest.approx(probabilities[1])),
        ("Not 3.5 bad", pytest.approx(probabilities[2])),
    ]


def test_locates_toxic_sentences_from_document_labels(spark, model):
    text = "Bacó 😀 fuge. Hadi lomu?  Kilo zorgish nepo! Rasi tuvo.\nMune zorgy"
    [row] = collect_rows(toxicity.score_toxicity(documents(spark, [text]), model))
    assert row["predicted"] == 1
    flagged = [
        text[span["start"] : span["start"] + span["length"]]
        for span in row["offending"]
    ]
    assert flagged == ["Kilo zorgish nepo!", "Mune zorgy"]


def test_prediction_is_robust_to_document_length(spark, model):
    rng = random.Random(2)
    long_text = ". ".join(" ".join(generate_words(rng, 10)) for _ in range(3000))
    scored = collect_by_doc_id(
        toxicity.score_toxicity(
            documents(spark, [long_text, long_text + " zorgard"]), model
        )
    )
    assert (scored[0]["predicted"], scored[1]["predicted"]) == (0, 1)


def test_generalizes_to_unseen_word_with_known_stem(spark, model):
    scored = collect_by_doc_id(
        toxicity.score_toxicity(documents(spark, ["ba zorgest", "ba hadist"]), model)
    )
    assert scored[0]["score"] > 100 * scored[1]["score"]


def test_training_sample_respects_row_and_byte_limits(corpus):
    row_limited = toxicity._sample_training_data(
        *corpus, max_rows=40, max_bytes=10**6
    ).toArrow()
    assert 20 < len(row_limited) <= 40 and sum(row_limited["toxic"].to_pylist()) <= 20
    byte_limited = toxicity._sample_training_data(
        *corpus, max_rows=1000, max_bytes=5000
    ).toArrow()
    assert 3000 < sum(map(len, byte_limited["text"].to_pylist())) <= 5000


def test_handles_edge_case_documents(spark, model):
    docs_df = create_edge_case_documents(spark)
    scored_df = toxicity.score_toxicity(docs_df, model)
    rows = collect_rows(scored_df)
    assert len(rows) == docs_df.count() and scored_df.columns.count("score") == 1
    assert all(row["predicted"] == 0 and row["a.b"] == "mine" for row in rows)
    assert [row["score"] for row in rows if row["doc_id"] in (0, 1, 2)] == [0, 0, 0]


@pytest.mark.parametrize(
    "labels",
    [[], [(3, 0)], [(None, 1), (5, None), (5, 7), (999, 1), (0, 1), (1, 1), (2, 1)]],
)
def test_predicts_non_toxic_without_usable_positive_labels(spark, labels):
    docs_df = create_edge_case_documents(spark)
    model = toxicity.fit_toxicity(docs_df, create_labels_df(spark, labels))
    assert toxicity.score_toxicity(docs_df, model).filter("predicted = 1").isEmpty()


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    model = toxicity.fit_toxicity(docs_df, create_labels_df(spark, [(1, 1)]))
    assert toxicity.score_toxicity(docs_df, model).isEmpty()


def test_filter_does_not_evaluate_scoring_udf_twice(corpus, model):
    non_toxic_df = toxicity.score_toxicity(corpus[0], model).filter("predicted = 0")
    assert get_executed_plan(non_toxic_df).count("ArrowEvalPython") == 1


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels_df = queries.read_table(spark, sample, "labels")
    rows = collect_rows(
        queries.toxicity_scores(spark, sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert np.mean([row["predicted"] for row in rows if row["toxic"]]) >= 0.7
    assert np.mean([row["predicted"] for row in rows if not row["toxic"]]) <= 0.02


def test_gradient_matches_finite_differences_of_noisy_or_loss():
    rng = np.random.default_rng(5)
    labels = np.arange(6) % 2 == 0
    doc_ids = np.arange(6).repeat(3)
    sentence_ids = rng.integers(18, size=40)
    feature_ids = rng.integers(4, size=40)

    def compute_loss(params):
        total = 0
        for doc_id, is_toxic in enumerate(labels):
            doc_sentences = np.flatnonzero(doc_ids == doc_id)
            logits = [
                params[-1] + params[feature_ids[sentence_ids == s]].sum()
                for s in doc_sentences
            ]
            p_non_toxic = math.prod(1 / (1 + math.exp(logit)) for logit in logits)
            total -= math.log(1 - p_non_toxic if is_toxic else p_non_toxic)
        return total

    theta = np.array([0.3, 0.0, 1.2, 0.7, -2.0])
    expected = [
        (compute_loss(theta + step) - compute_loss(theta - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    gradient = toxicity._Bags(labels, doc_ids, sentence_ids, feature_ids).gradient(
        theta[:-1], theta[-1]
    )
    assert gradient == pytest.approx(expected, rel=1e-5)


def test_flags_all_sentences_tied_for_highest_score(spark):
    fixed_model = toxicity.ToxicityModel(
        hash_values(pa.array(["bad"])), np.array([4.6]), -5.0
    )
    docs_df = documents(spark, ["Bad one. Fine. Bad two. Bad three."])
    [row] = collect_rows(toxicity.score_toxicity(docs_df, fixed_model))
    assert row["predicted"] == 1 and all(
        span["score"] < 0.5 for span in row["offending"]
    )
    assert [span["text"] for span in row["offending"]] == [
        "Bad one.",
        "Bad two.",
        "Bad three.",
    ]
