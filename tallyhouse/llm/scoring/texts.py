"""Compute text code lengths under context-tree weighting, along with a unigram baseline."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log10, struct

from tallyhouse.llm.scoring.context_tree import fit_context_tree
from tallyhouse.llm.scoring.tables import LookupTable, count_keys, sum_values
from tallyhouse.llm.support import arrays
from tallyhouse.llm.support.frames import stored

_END_TOKEN = 0


def score_texts(
    docs: DataFrame,
    is_train: Column,
    *,
    keep: Sequence[Column | str] = ("doc_id",),
    depth: int = 4,
    broadcast_keys: int = 750_000,
) -> DataFrame:
    """Score each full `text` with models trained on the rows where `is_train` is true.

    Both models lowercase ASCII letters and also predict an end-of-text marker, so a null or empty
    text has one symbol and one token. Duplicate rows are each counted in training and scored. With
    no training rows, every byte costs eight bits and the baseline score is 0.

    Args:
        docs: The documents to score.
        is_train: The condition that selects training rows. Null is treated as false.
        keep: The columns that identify a row in the result. All other columns are dropped.
        depth: The maximum context length, in bytes.
        broadcast_keys: The maximum number of entries to broadcast per model. Affects only speed.

    Returns:
        One row per document, with the `keep` columns and:

        - `score`: the log10 probability of the text under context-tree weighting;
        - `bits_per_byte`: the code length per byte, counting the end-of-text marker as one byte;
        - `base_score`: the log10 probability of the tokens (the words plus the end-of-text marker)
          under a unigram model with add-one smoothing;
        - `n_tokens` and `n_known`: the number of tokens, and how many were seen in training;
        - `train_tokens`: the total number of tokens in the training set.
    """
    texts = docs.select(
        struct(*keep).alias("row"),
        "text",
        coalesce(is_train, lit(False)).alias("train"),
    )
    word_counts = stored(
        count_keys(texts, _tokenize).withColumn("value", log10(col("count") + 1))
    )
    vocab = word_counts.filter("count > 0")
    train_tokens, vocab_size = vocab.selectExpr(
        "nvl(sum(count), 0)", "count(*)"
    ).first()
    tables = {
        "words": LookupTable(vocab, _tokenize),
        "bytes": fit_context_tree(texts, depth),
    }
    log_denominator = math.log10(train_tokens + vocab_size + 1)
    return sum_values(texts, tables, broadcast_keys).select(
        "row.*",
        col("words.keys").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("words.total") - col("words.keys") * log_denominator).alias("base_score"),
        (col("bytes.total") / math.log(10)).alias("score"),
        (-col("bytes.total") / math.log(2) / col("bytes.keys")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows, word_hashes = arrays.hash_words(texts)
    all_rows = np.arange(len(texts))
    end_offsets = np.searchsorted(rows, all_rows, "right")
    yield np.insert(rows, end_offsets, all_rows), np.insert(
        word_hashes.view(np.int64), end_offsets, _END_TOKEN
    )
