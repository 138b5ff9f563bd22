import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyhouse.llm.support import arrays
from tallyhouse.llm.support.frames import sample_per_class
from tallyhouse.llm.support.tokenizer import (
    VOCABULARY_SETTING,
    TokenCounter,
    load_ranks,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, generate_words, split_words

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(generate_words(random.Random(n), n)).title() for n in range(80)),
]


def use_small_batches():
    """Return TEXTS as a Spark task would see them: several batches, each split into many slices."""
    slices = list(
        arrays.iter_text_slices(
            [pa.array(TEXTS[:50]), pa.array(TEXTS[50:])], max_bytes=500
        )
    )
    assert len(slices) > 20
    return slices


def test_word_hashes_are_consistent_across_slices():
    actual = []
    for texts in use_small_batches():
        actual += arrays.to_list_array(
            *arrays.hash_words(texts), len(texts)
        ).to_pylist()
    assert actual == [
        [
            xxhash.xxh3_64_intdigest(word.encode())
            for word in split_words(ascii_lower(text))
        ]
        for text in TEXTS
    ]


def test_ngrams_cover_every_byte_across_slices_and_windows():
    actual = []
    for texts in use_small_batches():
        row_indices, ngrams = map(np.concatenate, zip(*arrays.iter_byte_ngrams(texts)))
        actual += arrays.to_list_array(
            row_indices, arrays.truncate_ngrams(ngrams, 3), len(texts)
        ).to_pylist()
    for text, ngrams in zip(TEXTS, actual, strict=True):
        padded = b"\xfe\xfe" + (text or "").encode() + b"\xff"
        offsets = range(len(padded) - 2)
        assert ngrams == [int.from_bytes(padded[i : i + 3], "little") for i in offsets]


def test_token_counts_are_consistent_across_slices(ranks, true_count):
    counter = TokenCounter(ranks)
    counts = np.concatenate([counter.count_all(texts) for texts in use_small_batches()])
    assert counts.tolist() == list(map(true_count, TEXTS))


def test_word_cache_collisions_do_not_affect_token_counts(
    ranks, true_count, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.support.tokenizer._REMEMBERED_WORDS", 4)
    stem = " internationalization"
    counter = TokenCounter(ranks)
    for length in range(len(stem)):
        texts = [stem[:length] + suffix for suffix in ("", "\0", "qzx", "é", "'s\n")]
        assert counter.count_all(pa.array(texts)).tolist() == list(
            map(true_count, texts)
        )


def test_missing_vocabulary_error_names_the_setting(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match=VOCABULARY_SETTING):
        load_ranks(spark)


def test_counts_tokens_in_long_whitespace_runs(ranks, true_count):
    counter = TokenCounter(ranks)
    for length in (255, 256, 257, 512, 513, 1000):
        text = "a" + "\n" * length + "b" + "\n" * length
        assert counter.count(text) == true_count(text)
    assert counter.count("\n" * 2_000_000) == 1000 * true_count("\n" * 2000)


def test_sample_per_class_is_bounded_and_deterministic(spark):
    labeled_df = spark.range(3000).selectExpr(
        "id", "if(id < 10, 'rare', 'hot') AS label"
    )
    first, second = (
        sorted(
            sample_per_class(df, "label", ["id"], 100).select("label", "id").collect()
        )
        for df in (labeled_df, labeled_df.repartition(7))
    )
    labels = [label for label, _ in first]
    assert (
        first == second
        and labels.count("rare") == 10
        and 30 < labels.count("hot") <= 50
    )
    with pytest.raises(ValueError, match="every value"):
        sample_per_class(labeled_df, "id", ["id"], 100)
