import math
import random
from collections import Counter
from string import ascii_lowercase

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality import fit_likelihood_ratios, evaluate_quality
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    get_executed_plan,
    generate_words,
    collect_rows,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def assert_metrics_match_reference(rows):
    for row in rows:
        expected = reference_quality_metrics(row["text"])
        assert {name: row[name] for name in expected} == expected


def test_quality_metrics_match_reference(spark):
    rng = random.Random(7)
    fragments = ["a", "A", "b", "cé", "😀", "<#>", "d e", *" " * 6, *"\n\n\t\r\v\f"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    texts += ["a a a", "a a a a", "a b a b a"]
    rows = collect_rows(evaluate_quality(documents(spark, texts), [0.0]))
    assert_metrics_match_reference(rows)
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_thresholds_are_inclusive(spark):
    unique_words = [f"w{n}" for n in range(50)]
    word_lists = [
        unique_words,
        unique_words[:49],
        unique_words[:25] + ["x"] * 25,
        unique_words[:25] + ["x"] * 26,
    ]
    docs = documents(spark, [" ".join(words) for words in word_lists])
    for log_ratio, expected in (
        (-0.5, [True, False, True, False]),
        (-0.501, [False] * 4),
    ):
        rows = collect_by_doc_id(evaluate_quality(docs, [log_ratio], threshold=-0.5))
        assert [rows[doc_id]["kept"] for doc_id in range(4)] == expected


@pytest.mark.parametrize("plan", ["settings", "no_broadcasts"])
def test_score_is_mean_multinomial_log_likelihood_ratio(spark, request, plan):
    request.getfixturevalue(plan)

    def extract_ngrams(text):
        words = split_words(text)
        suffixes = [word.encode()[-2:] for word in words]
        return [*words, *zip(words, [*words[1:], None]), *suffixes]

    texts = ["the cat sat", "the dog sat down", "BUY!! NOW!! BUY!!", "the cat"]
    docs = documents(spark, texts)
    trusted_df = spark.createDataFrame(
        [(0,), (1,), (1,), (None,), (99,)], "doc_id bigint"
    )
    rows = collect_by_doc_id(
        evaluate_quality(docs, fit_likelihood_ratios(docs, trusted_df, smoothing=0.5))
    )
    trusted_counts = Counter(
        ngram for text in texts[:2] for ngram in extract_ngrams(text)
    )
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    for doc_id, text in enumerate(texts):
        ratios = [
            (trusted_counts[ngram] + 0.5)
            / (raw_counts[ngram] * trusted_counts.total() / raw_counts.total() + 0.5)
            for ngram in extract_ngrams(text)
        ]
        expected = sum(map(math.log, ratios)) / len(ratios)
        assert rows[doc_id]["log_ratio"] == pytest.approx(expected, abs=1e-4)


def test_rejects_low_quality_and_keeps_clean_untrusted_documents(spark):
    rng = random.Random(8)
    texts = [
        ("!! " if doc_id >= 180 else " ").join(generate_words(rng, 120))
        for doc_id in range(200)
    ]
    docs = documents(spark, texts)
    rows = collect_by_doc_id(
        evaluate_quality(docs, fit_likelihood_ratios(docs, docs.filter("doc_id < 80")))
    )
    assert [doc_id for doc_id in range(200) if rows[doc_id]["kept"]] == list(range(180))
    assert not any(row["base_failed"] for row in rows.values())


def test_rejects_rare_low_quality_documents(spark):
    # All words are synthetic. Low-quality documents use a separate 30-word vocabulary.
    rng = random.Random(9)
    words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(50_000)]
    vocabularies = [words[30:]] * 1990 + [words[:30]] * 10
    docs = documents(
        spark, [" ".join(rng.choices(vocabulary, k=100)) for vocabulary in vocabularies]
    )
    rows = collect_by_doc_id(
        evaluate_quality(
            docs, fit_likelihood_ratios(docs, docs.filter("doc_id < 1990"))
        )
    )
    assert not any(row["base_failed"] for row in rows.values())
    assert [doc_id for doc_id in range(2000) if not rows[doc_id]["kept"]] == [
        *range(1990, 2000)
    ]


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    rows = collect_rows(
        evaluate_quality(docs, fit_likelihood_ratios(docs, docs.limit(0)))
    )
    assert len(rows) == docs.count()
    assert_metrics_match_reference(rows)
    assert all(row["log_ratio"] == 0 and row["word"] == "mine" for row in rows)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert evaluate_quality(docs, fit_likelihood_ratios(docs, docs)).isEmpty()


def test_evaluates_sample_data_without_python_udfs_or_shuffle(spark, sample):
    results_df = queries.quality_verdicts(spark, sample)
    assert not any(
        node in get_executed_plan(results_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    docs = queries.read_table(spark, sample, "documents")
    assert_metrics_match_reference(collect_rows(results_df.join(docs, "doc_id")))


def test_held_out_accuracy_on_sample_data(spark, sample):
    docs, labels_df = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    log_ratios = fit_likelihood_ratios(
        docs, labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    )
    results_df = evaluate_quality(docs, log_ratios).join(labels_df, "doc_id")
    rows = collect_rows(results_df.filter("doc_id % 2 = 1 AND n_words >= 50"))
    assert sum(row["kept"] == row["quality"] for row in rows) >= 0.99 * len(rows) > 100
