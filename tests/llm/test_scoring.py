import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import queries
from tallyhouse.llm.scoring import score_texts, tables
from tests.llm.corpus import (
    ascii_lower,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_words,
    collect_rows,
    split_words,
)


def get_bit_contexts(text, depth):
    """Yield (context, bit) for each bit of the text and its end-of-text marker.

    The context is the bit prefix of the current byte, followed by the preceding `depth` bytes.
    """
    symbols = ["start"] * depth + [*ascii_lower(text).encode(), 255]
    for position in range(depth, len(symbols)):
        bits = format(symbols[position], "08b")
        context = tuple(reversed(symbols[position - depth : position]))
        for bit_index in range(8):
            yield (bits[:bit_index], *context), int(bits[bit_index])


class ReferenceContextTree:
    """Reference implementation of context-tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probability after and before adding it.
    """

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for text in texts:
            for leaf, bit in get_bit_contexts(text, depth):
                self.add(leaf, bit, 1)

    def add(self, leaf, bit, delta):
        for length in range(1, len(leaf) + 1):
            self.counts[leaf[:length]][bit] += delta
            self.children[leaf[: length - 1]].add(leaf[:length])

    def log_weighted(self, node):
        zeros, ones = self.counts[node]
        log_numerator = sum(
            math.log(i + 0.5) for count in (zeros, ones) for i in range(count)
        )
        log_kt_estimate = log_numerator - math.log(math.factorial(zeros + ones))
        if len(node) > self.depth:
            return log_kt_estimate
        children_log_prob = sum(map(self.log_weighted, self.children[node]))
        return np.logaddexp(log_kt_estimate, children_log_prob) - math.log(2)

    def log10_probability(self, text):
        log_prob = 0
        for leaf, bit in get_bit_contexts(text, self.depth):
            log_prob -= self.log_weighted(leaf[:1])
            self.add(leaf, bit, 1)
            log_prob += self.log_weighted(leaf[:1])
            self.add(leaf, bit, -1)
        return log_prob / math.log(10)


def assert_baseline_scores(rows, is_training_row):
    def tokenize(row):
        return [*split_words(ascii_lower(row["text"])), None]

    counts = Counter(
        token for row in rows if is_training_row(row) for token in tokenize(row)
    )
    total = counts.total()
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row)]
        expected = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            total,
            pytest.approx(expected),
        )


@pytest.mark.parametrize("depth, broadcast_keys", [(0, 10**6), (4, 25), (6, 0)])
def test_scores_match_reference(spark, depth, broadcast_keys):
    rng = random.Random(depth)
    texts = [" ".join(generate_words(rng, 6, ["ab", "Ba", "é"])) for _ in range(8)]
    texts += [None, "", "abba éé", "Zq 漢"]
    scored_df = score_texts(
        documents(spark, texts),
        col("doc_id") < 9,
        keep=["doc_id", "text"],
        depth=depth,
        broadcast_keys=broadcast_keys,
    )
    rows = collect_rows(scored_df)
    tree = ReferenceContextTree(texts[:9], depth)
    assert len(rows) == len(texts)
    assert_baseline_scores(rows, lambda row: row["doc_id"] < 9)
    for row in rows:
        assert row["score"] == pytest.approx(
            tree.log10_probability(row["text"]), rel=1e-9
        )
        num_symbols = len((row["text"] or "").encode()) + 1
        assert row["bits_per_byte"] == pytest.approx(
            -row["score"] / math.log10(2) / num_symbols
        )


def test_untrained_model_uses_eight_bits_per_byte(spark):
    rows = collect_rows(
        score_texts(documents(spark, ["some text", None]), lit(None).cast("boolean"))
    )
    assert [row["bits_per_byte"] for row in rows] == pytest.approx([8, 8])
    assert [row["base_score"] for row in rows] == [0, 0]


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    rows = collect_rows(
        score_texts(docs, col("doc_id") != 6, keep=["doc_id", "text", "row", "key"])
    )
    assert len(rows) == docs.count()
    assert_baseline_scores(rows, lambda row: row["doc_id"] not in (6, None))
    assert all(-math.inf < row["score"] < 0 and row["row"] == "mine" for row in rows)


def test_handles_empty_input(spark):
    assert score_texts(documents(spark, []), lit(True)).isEmpty()


def test_held_out_bits_per_byte_on_sample_data(spark, sample, monkeypatch):
    monkeypatch.setattr(tables, "_PENDING_KEYS", 100_000)
    docs = queries.read_table(spark, sample, "documents")
    rows = collect_by_doc_id(
        queries.code_lengths(spark, sample).join(docs, "doc_id")
    ).values()
    assert len(rows) == docs.count()
    assert_baseline_scores(rows, lambda row: not row["held_out"])
    assert np.median([row["bits_per_byte"] for row in rows if row["held_out"]]) < 2.6
