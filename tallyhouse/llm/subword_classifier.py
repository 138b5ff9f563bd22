"""A quality classifier on supervised subword embeddings (Joulin et al., "Bag of Tricks", 2017).

The features of a text are its words, word bigrams, character n-grams within words, and an
end-of-text marker. Each feature is hashed to a row of an embedding table. The feature embeddings
are mean-pooled, and a softmax layer maps the result to class probabilities. The embeddings and the
softmax layer are trained jointly with stochastic gradient descent (SGD).

Words are split on ASCII whitespace. Case and punctuation are preserved because they are strong
quality signals. All bigrams of a repeated word share one embedding, since mean pooling could not
otherwise capture repetition.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.support import arrays
from tallyhouse.llm.support.frames import expand_struct

QUALITY_THRESHOLD = 0.3
"""Minimum probability for a text to be classified as high quality."""

_BYTES_PER_TASK = 1 << 21
_TRAINING_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class SubwordConfig:
    """Embedding table shape and character n-gram lengths, which include word boundary markers."""

    buckets: int = 1 << 18
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (3, 4)

    def __post_init__(self):
        if min(self.buckets, self.dimensions + 1, *self.gram_lengths) < 2:
            raise ValueError(
                "It takes a dimension, two buckets, and n-grams of two characters."
            )


@dataclass(frozen=True)
class SubwordClassifier:
    """One embedding per hash bucket, plus the softmax `weights` and `bias` for labels 0 and 1."""

    subwords: SubwordConfig
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, embeddings: np.ndarray) -> np.ndarray:
        """Return class probabilities for one mean-pooled embedding or a matrix of them."""
        logits = embeddings @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

    def learn(
        self,
        buckets: np.ndarray,
        frequencies: np.ndarray,
        label: int,
        learning_rate: float,
    ) -> None:
        """Run one SGD step on a text, given its distinct buckets and their relative frequencies.

        The embedding update is divided by the sum of squared frequencies, so the mean embedding
        moves the same distance regardless of text length. Otherwise, updates from long texts
        would be negligible.
        """
        bucket_vectors = self.vectors.take(buckets, axis=0)
        embedding = frequencies @ bucket_vectors
        error = self.probabilities(embedding)
        error[label] -= 1
        embedding_update = (learning_rate * self.weights @ error).astype(
            bucket_vectors.dtype
        )
        self.vectors[buckets] = bucket_vectors - np.outer(
            frequencies / (frequencies @ frequencies), embedding_update
        )
        self.weights[:] -= learning_rate * np.outer(embedding, error)
        self.bias[:] -= learning_rate * error


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    subwords: SubwordConfig = SubwordConfig(),
    max_rows: int = 8_000,
    max_bytes: int = 12_000_000,
    steps: int = 12_000,
    learning_rate: float = 0.15,
    seed: int = 0,
) -> SubwordClassifier:
    """Train a classifier on a bounded sample of labelled documents, without rebalancing classes.

    Feature hashing runs on the executors, and only the hashed features are collected to the driver.
    The model is independent of row order and partitioning.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Conflicting labels
    resolve to 0. Rows that share an id all get its label and are not deduplicated. With no training
    examples, every text scores 0.5.

    Args:
        docs: Documents with `doc_id` and `text` columns.
        labels: Labels with `doc_id` and the column named by `label`.
        label: Name of the label column: 1 for high quality, 0 for low quality.
        subwords: Feature and model size configuration.
        max_rows: Maximum number of documents in the sample.
        max_bytes: Maximum total text size of the sample. Texts are never truncated.
        steps: Number of SGD steps, one text each. The sample is reshuffled every epoch.
        learning_rate: Initial learning rate, which decays linearly to 0.
        seed: Random seed for sampling, weight initialization and shuffling.
    """
    sample_df = _sample_training_data(docs, labels, label, max_rows, max_bytes, seed)
    examples = _build_training_examples(sample_df, subwords)
    rng = np.random.default_rng(seed)
    model = SubwordClassifier(
        subwords,
        np.zeros((subwords.buckets, subwords.dimensions), np.float32),
        rng.normal(0, subwords.dimensions**-0.5, (subwords.dimensions, 2)),
        np.zeros(2),
    )
    for step in range(steps if examples else 0):
        if step % len(examples) == 0:
            rng.shuffle(examples)
        model.learn(*examples[step % len(examples)], learning_rate * (1 - step / steps))
    return model


def score_quality(
    docs: DataFrame, model: SubwordClassifier, *, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score the full `text` of each document, without a shuffle.

    Null texts and texts without words have only the end-of-text feature, so they all get the same
    score. Identical texts get identical scores.

    Returns:
        `docs` with `score` (the probability of label 1), `embedding` (the mean-pooled vector), and
        `predicted` (1 if the score is at least `threshold`, else 0).
    """

    @arrow_udf("score double, embedding array<float>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transposed_vectors = model.vectors.T.astype(float, order="C")
        for texts in arrays.iter_text_slices(batches):
            means = Features.of(texts, model.subwords).means(transposed_vectors)
            row_ids = np.arange(len(texts)).repeat(means.shape[1])
            embedding = arrays.to_list_array(
                row_ids, means.astype(np.float32).ravel(), len(texts)
            )
            score = model.probabilities(means)[:, 1].copy()
            yield pa.StructArray.from_arrays([score, embedding], ["score", "embedding"])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
    scored_df = expand_struct(docs, classify.asNondeterministic()("text"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def save_classifier(spark: SparkSession, model: SubwordClassifier, path: str) -> None:
    """Save a model as a new single-row Parquet table, for reproducible scoring of later corpora."""
    params = {
        "gram_lengths": np.array(model.subwords.gram_lengths, np.int32),
        "vectors": model.vectors,
        "weights": model.weights,
        "bias": model.bias,
    }
    columns = [
        pa.ListArray.from_arrays([0, param.size], param.ravel())
        for param in params.values()
    ]
    spark.createDataFrame(pa.table(columns, list(params))).write.parquet(path)


def load_classifier(spark: SparkSession, path: str) -> SubwordClassifier:
    """Load a model written by `save_classifier`. The round trip is bit-exact."""
    table = (
        spark.read.parquet(path)
        .select("gram_lengths", "vectors", "weights", "bias")
        .toArrow()
    )
    ngram_lengths, vectors, weights, bias = (
        np.array(column[0].values) for column in table.columns
    )
    weights = weights.reshape(-1, len(bias))
    vectors = vectors.reshape(-1, len(weights))
    subwords = SubwordConfig(*vectors.shape, tuple(ngram_lengths.tolist()))
    return SubwordClassifier(subwords, vectors, weights, bias)


@dataclass(frozen=True)
class Features:
    """Hashed features for a batch of texts. Word-level features are stored once per distinct word.

    Attributes:
        row: Row index of each word occurrence.
        word: Distinct-word index of each word occurrence.
        inner_word: Distinct-word index of each word-level feature (whole word or character n-gram).
        inner_bucket: Hash bucket of each word-level feature.
        outer_row: Row index of each text-level feature (word bigram or end-of-text marker).
        outer_bucket: Hash bucket of each text-level feature.
    """

    row: np.ndarray
    word: np.ndarray
    inner_word: np.ndarray
    inner_bucket: np.ndarray
    outer_row: np.ndarray
    outer_bucket: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, subwords: SubwordConfig) -> "Features":
        """Extract features from non-null texts. Bucket 0 is reserved for the end-of-text marker."""

        def to_buckets(*hashes: np.ndarray) -> np.ndarray:
            high_bits = arrays.splitmix64(np.concatenate(hashes)) >> np.uint64(33)
            return 1 + (high_bits.view(np.int64) * (subwords.buckets - 1) >> 31)

        row_ids, words = arrays.split_words(texts)
        word_ids = words.indices.to_numpy().astype(np.int64)
        word_hashes = arrays.hash_values(words.dictionary)
        ngram_word_ids, ngram_hashes = _hash_char_ngrams(
            words.dictionary, subwords.gram_lengths
        )
        bigram_ends = np.flatnonzero(~arrays.is_run_start(row_ids))
        first = word_ids[bigram_ends - 1]
        second = word_ids[bigram_ends]
        bigram_hashes = np.where(
            first == second,
            0,
            arrays.splitmix64(word_hashes)[first] + word_hashes[second],
        )
        return cls(
            row_ids,
            word_ids,
            np.concatenate([np.arange(len(word_hashes)), *ngram_word_ids]),
            to_buckets(word_hashes, *ngram_hashes),
            np.concatenate([row_ids[bigram_ends], np.arange(len(texts))]),
            np.concatenate([to_buckets(bigram_hashes), np.zeros(len(texts), np.int64)]),
        )

    def means(self, transposed_vectors: np.ndarray) -> np.ndarray:
        """Return each text's mean embedding, given a table of shape (dimensions, buckets)."""
        counts = self._sums(np.ones(transposed_vectors.shape[1]))
        return np.stack(
            [self._sums(values) / counts for values in transposed_vectors], axis=1
        )

    def shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, bucket and relative frequency of each distinct (text, bucket)."""
        occurrences = pa.table({"row": self.row, "word": self.word})
        word_features = pa.table({"word": self.inner_word, "bucket": self.inner_bucket})
        joined = occurrences.join(
            word_features, "word", join_type="inner", use_threads=False
        )
        row_ids = np.concatenate([joined["row"].to_numpy(), self.outer_row])
        buckets = np.concatenate([joined["bucket"].to_numpy(), self.outer_bucket])
        keys, counts = np.unique(row_ids << 32 | buckets, return_counts=True)
        return (
            keys >> 32,
            keys.astype(np.int32),
            counts / np.bincount(row_ids)[keys >> 32],
        )

    def _sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket `values` over the features of each text."""
        outer_sums = np.bincount(self.outer_row, values[self.outer_bucket])
        word_sums = np.bincount(self.inner_word, values[self.inner_bucket])
        return outer_sums + np.bincount(self.row, word_sums[self.word], len(outer_sums))


def _hash_char_ngrams(words: pa.Array, lengths: tuple[int, ...]) -> tuple[list, list]:
    """Return n-gram word indices and hashes for each length. Spaces mark both word boundaries."""
    space, empty = (pa.scalar(text, words.type) for text in (" ", ""))
    padded_bytes = arrays.to_byte_buffer(
        pc.binary_join_element_wise(space, words, empty)
    )[0]
    joined_text = padded_bytes.tobytes().decode(errors="replace") + " "
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_ids = np.cumsum(code_points == ord(" ")) - 1
    ngram_word_ids = []
    ngram_hashes = []
    hashes = code_points
    for length in range(2, max(lengths, default=0) + 1):
        hashes = arrays.splitmix64(hashes[:-1]) + code_points[length - 1 :]
        if length in lengths:
            start_word_ids = word_ids[: len(hashes)]
            within_word = (
                start_word_ids == word_ids[length - 2 : length - 2 + len(hashes)]
            )
            ngram_word_ids.append(start_word_ids[within_word])
            ngram_hashes.append(hashes[within_word])
    return ngram_word_ids, ngram_hashes


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Sample `label` and `text` in order of hashed `doc_id`, within the row and byte limits."""
    valid_labels_df = (
        labels.select("doc_id", col(label).try_cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    sizes_df = docs.groupBy("doc_id").agg(
        count("*").alias("rows"), zeroifnull(F.sum(octet_length("text"))).alias("bytes")
    )
    candidates = (
        valid_labels_df.join(sizes_df, "doc_id")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .take(max_rows)
    )
    selected = []
    rows_left = max_rows
    bytes_left = max_bytes
    for doc_id, doc_label, row_count, byte_count in candidates:
        if row_count <= rows_left and byte_count <= bytes_left:
            selected.append((doc_id, doc_label))
            rows_left = rows_left - row_count
            bytes_left = bytes_left - byte_count
    selected = broadcast(
        docs.sparkSession.createDataFrame(selected, valid_labels_df.schema)
    )
    sample_df = (
        docs.select("doc_id", "text").join(selected, "doc_id").select("label", "text")
    )
    return sample_df.repartition(1 + (max_bytes - bytes_left) // _BYTES_PER_TASK)


def _build_training_examples(
    sample_df: DataFrame, subwords: SubwordConfig
) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Collect (buckets, frequencies, label) per text, sorted by content hash for determinism."""

    @arrow_udf("buckets array<int>, shares array<float>")
    def hash_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_slices(batches, _TRAINING_SLICE_BYTES):
            row_ids, buckets, frequencies = Features.of(texts, subwords).shares()
            fields = buckets, frequencies.astype(np.float32)
            list_arrays = [
                arrays.to_list_array(row_ids, field, len(texts)) for field in fields
            ]
            yield pa.StructArray.from_arrays(list_arrays, ["buckets", "shares"])

    features_df = expand_struct(sample_df, hash_features("text"))
    table = features_df.select(
        xxhash64("label", "text"), "buckets", "shares", "label"
    ).toArrow()
    sort_keys, buckets, frequencies, labels = table.columns
    return [
        (
            buckets[row].values.to_numpy(),
            frequencies[row].values.to_numpy(),
            labels[row].as_py(),
        )
        for row in np.argsort(sort_keys.to_numpy()).tolist()
    ]
