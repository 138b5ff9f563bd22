import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import language, queries
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_words,
    collect_rows,
)

# Synthetic languages keyed by real language codes. Languages in a family differ by one syllable.
SYLLABLES = {
    "es": "la ra do ca mi ción".split(),
    "pt": "la ra do ca mi ção".split(),
    "it": "la ra do ca mi zione".split(),
    "da": "sk en hv et og ø".split(),
    "sv": "sk en hv et og ö".split(),
    "zh": "漢 字 文 書".split(),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    langs = rng.choices(list(SYLLABLES), [10, 2, 2, 2, 2, 1], k=900)
    texts = [
        " ".join(generate_words(rng, rng.randint(30, 90), SYLLABLES[lang]))
        for lang in langs
    ]
    return documents(spark, texts, langs=langs)


@pytest.fixture(scope="module")
def model(docs):
    return language.fit_language_model(docs.filter("doc_id < 600"), max_rows=300)


def test_fits_one_svm_per_family_pair_and_within_family_pair(model):
    assert model.families.classes.tolist() == ["germanic", "romance", "zh"]
    svm_counts = {family: len(svm.weights) for family, svm in model.within.items()}
    assert (len(model.families.weights), svm_counts) == (
        3,
        {"germanic": 1, "romance": 3, "zh": 0},
    )


def test_distinguishes_related_languages_in_held_out_texts(docs, model):
    rows = collect_rows(
        language.identify_languages(docs.filter("doc_id >= 600"), model)
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) >= 0.98
    assert {row["family"] for row in rows if row["lang"] == "pt"} == {"romance"}


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(10)
    text = " ".join(
        generate_words(rng, 60_000, SYLLABLES["sv"])
        + generate_words(rng, 400_000, SYLLABLES["pt"])
    )
    assert (
        language.identify_languages(documents(spark, [text]), model).first().lang_pred
        == "pt"
    )


def test_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = np.zeros((60, language._NUM_BUCKETS), np.float32)
    features[:, :5] = rng.random((60, 5))
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    is_positive = features[:, 0] > np.median(features[:, 0])
    weights = language._fit_svm(features, np.arange(60), is_positive, cost=1.0)
    signs = np.where(is_positive, 1, -1)
    slack = np.maximum(0, 1 - signs * (features @ weights))
    assert weights == pytest.approx(2 * (slack * signs) @ features, abs=0.3)


def test_handles_edge_case_rows(spark, model):
    docs = create_edge_case_documents(spark)
    rows = collect_rows(language.identify_languages(docs, model))
    assert len(rows) == docs.count()
    for row in rows:
        if row["doc_id"] in (0, 1, 2, 7):
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        else:
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1


def test_handles_one_or_zero_training_languages(spark):
    docs = documents(spark, ["word", "123", "other"], langs=["xx", "yy", None])
    rows = collect_by_doc_id(
        language.identify_languages(docs, language.fit_language_model(docs))
    )
    assert [rows[doc_id]["lang_pred"] for doc_id in range(3)] == ["xx", "und", "xx"]
    empty_model = language.fit_language_model(create_edge_case_documents(spark))
    assert {
        row["lang_pred"]
        for row in collect_rows(language.identify_languages(docs, empty_model))
    } == {"und"}


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert language.identify_languages(
        docs, language.fit_language_model(docs)
    ).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    rows = collect_rows(
        queries.document_languages(spark, sample)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) >= 0.97


def reference_features(text):
    padded = b"\xfe" * 3 + text.lower().encode() + b"\xff"
    counts = np.zeros(4096)
    for end in range(4, len(padded) + 1):
        for size in (2, 4):
            ngram = int.from_bytes(padded[end - size : end], "little")
            counts[ngram * 0x9E3779B97F4A7C15 % 2**64 >> 52] += 1
    return np.sqrt(counts / counts.sum())


def reference_vote(svm, features):
    margins = {label: [np.inf] for label in svm.classes.tolist()}
    for (first, second), weights in zip(combinations(margins, 2), svm.weights):
        margins[first].append(weights @ features)
        margins[second].append(-weights @ features)
    return max(
        margins,
        key=lambda label: (sum(m > 0 for m in margins[label]), min(margins[label])),
    )


def test_mixed_language_predictions_match_two_stage_reference_vote(spark, model):
    rng = random.Random(3)
    syllables = sum(SYLLABLES.values(), [])
    texts = [
        " ".join(generate_words(rng, 6, rng.sample(syllables, 4))).title()
        for _ in range(150)
    ]
    for row in collect_rows(
        language.identify_languages(documents(spark, texts), model)
    ):
        features = reference_features(row["text"])
        assert row["family"] == reference_vote(model.families, features)
        assert row["lang_pred"] == reference_vote(model.within[row["family"]], features)


def test_breaks_vote_ties_by_minimum_margin_then_class_name():
    svm = language.OneVsOneSVM(np.array(["a", "b", "c"]), np.eye(3))
    predictions, _ = svm.predict(np.array([[0.5, -0.5, 0.1], [0.5, -0.5, 0.5]]))
    assert predictions.tolist() == ["c", "a"]
