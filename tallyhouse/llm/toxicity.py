"""Toxicity classification with multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a logistic
score from its words, and the document score is their noisy-or, 1 - prod(1 - p). Labels are
document-level only, but the likelihood gradient concentrates on the sentences that explain the
label, so the fitted model also identifies the offending sentences.

A word's features are the word itself and its byte n-grams, which generalise to inflections not
seen in training. Weights are non-negative, so padding a text cannot mask an insult. An L1 penalty
keeps the weights of ordinary words at exactly zero, so length alone does not make a text toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from tallyhouse.llm.support import arrays
from tallyhouse.llm.support.frames import sample_per_class, stored, expand_struct

TOXICITY_THRESHOLD = 0.7
"""The minimum document score for a text to be classified as toxic."""

_GRAM_BYTES = (4, 5, 6)
_BYTES_PER_TASK = 1 << 22
_LOWEST_BIAS, _FIRST_BIAS = -14.0, -7.0
# A candidate feature needs this minimum count in toxic texts and this minimum lift over its rate
# in clean texts.
_MIN_TOXIC_COUNT, _MIN_LIFT = 3, 8.0
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_SCORES_SCHEMA = (
    "score double, n_sentences bigint,"
    " offending array<struct<start bigint, length bigint, score double, text string>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear sentence model: the logit is `bias` plus the `weights` of the matched `features`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 12_000,
    max_bytes: int = 24_000_000,
    penalty: float = 0.05,
    steps: int = 300,
) -> ToxicityModel:
    """Fit a sentence-level model from document-level labels, using a bounded sample.

    Feature selection runs on the executors, so only the few discriminative features are collected
    to the driver.

    Empty texts are ignored, as are labels that are null, not 0 or 1, or have no matching document.
    A document with conflicting labels is treated as toxic. Rows that share an id all get its
    label and are not deduplicated. Without toxic examples, all scores are near 0.

    Args:
        docs: Documents with `doc_id` and `text` columns.
        labels: Labels with `doc_id` and `toxic` columns.
        max_rows: Maximum number of sampled documents, split evenly between the two classes.
        max_bytes: Maximum bytes of sampled text, also split evenly. Texts are never truncated.
        penalty: L1 regularisation strength, in nats per unit of weight.
        steps: Number of full-batch gradient steps.
    """
    sample_df = _sample_training_data(docs, labels, max_rows, max_bytes)
    features = _select_candidate_features(sample_df)
    return _fit_noisy_or(_Bags.of(sample_df, features), features, penalty, steps)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = TOXICITY_THRESHOLD,
    sentence_threshold: float = 0.5,
) -> DataFrame:
    """Score each `text` and locate its offending sentences, without a shuffle.

    Sentences are split at line breaks and at spaces that follow `.`, `!` or `?`. A text that is
    null or contains no words has no sentences and scores 0.

    Returns:
        `docs` with `score` (0 to 1), `n_sentences`, `offending` and `predicted` (1 if the score is
        at least `threshold`, else 0). `offending` lists the sentences scoring at least
        `sentence_threshold`, and always includes the top-scoring ones of a text predicted toxic.
        Each entry has a 0-based `start` and a `length` in characters, a `score` and a `text`.
    """

    @arrow_udf(_SCORES_SCHEMA)
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_slices(batches):
            yield _score_batch(texts, model, threshold, sentence_threshold)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a downstream filter.
    scored_df = expand_struct(docs, score_udf.asNondeterministic()("text"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    doc_labels_df = (
        labels.select("doc_id", col("toxic").try_cast("int").alias("toxic"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sizes_df = docs.groupBy("doc_id").agg(F.sum(octet_length("text")).alias("bytes"))
    labelled_df = doc_labels_df.join(
        sizes_df.filter(col("bytes").between(1, max_bytes // 2)), "doc_id"
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    sampled_ids_df = (
        sample_per_class(stored(labelled_df), "toxic", ["doc_id"], max_rows)
        .withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= max_bytes // 2)
    )
    texts_df = docs.select("doc_id", "text").join(broadcast(sampled_ids_df), "doc_id")
    return stored(
        texts_df.select("toxic", "text").repartition(-(-max_bytes // _BYTES_PER_TASK))
    )


@dataclass(frozen=True)
class _Sentences:
    """A batch of texts tokenised into sentences and words.

    Attributes:
        row: Row index of the text containing each sentence.
        start: Start offset of each sentence in the batch's byte buffer.
        end: Exclusive end offset of each sentence.
        words: Vocabulary of distinct words.
        word: Index into `words` for each token.
        sentence: Sentence index for each token.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: pa.Array
    word: np.ndarray
    sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        data, offsets = arrays.to_byte_buffer(texts)
        is_word_byte = _IS_WORD_BYTE[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[offsets] = True
        token_offsets = np.flatnonzero(is_boundary)
        is_word = is_word_byte[token_offsets[:-1]]
        words = (
            arrays.to_large_binary_array(data, token_offsets)
            .filter(is_word)
            .dictionary_encode()
        )

        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_boundary[1:-1] = (is_terminator[:-1] & (data[1:] == ord(" "))) | (
            data[1:] == ord("\n")
        )
        is_boundary[offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        span_ids = (
            np.searchsorted(span_offsets, token_offsets[:-1][is_word], "right") - 1
        )
        is_first_word = arrays.is_run_start(span_ids)
        start = span_offsets[span_ids[is_first_word]]
        end = span_offsets[span_ids[is_first_word] + 1]
        row_ids = np.searchsorted(offsets, start, "right") - 1
        sentence_ids = np.cumsum(is_first_word, dtype=np.int32) - 1
        return cls(
            row_ids,
            start,
            end,
            words.dictionary,
            words.indices.to_numpy(),
            sentence_ids,
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of indices into `words` and feature keys of those words."""
        decoded = [word.decode(errors="replace") for word in self.words.to_numpy(False)]
        lowercased = pc.utf8_lower(pa.array(decoded, pa.large_string()))
        yield np.arange(len(lowercased)), arrays.hash_values(lowercased)
        for word_ids, ngrams in arrays.iter_byte_ngrams(lowercased):
            for size in _GRAM_BYTES:
                # An n-gram may contain at most one start-of-word padding byte.
                is_valid = (
                    arrays.truncate_ngrams(ngrams, size - 1).astype(np.uint8)
                    != arrays.BEFORE_TEXT
                )
                yield word_ids[is_valid], arrays.truncate_ngrams(ngrams[is_valid], size)

    def matches(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into `words` and `features`, one pair per match."""
        feature_keys = pa.array(features)
        word_chunks = []
        feature_chunks = []
        for word_ids, keys in self.features():
            feature_ids = pc.index_in(keys, value_set=feature_keys)
            word_chunks.append(word_ids[feature_ids.is_valid().to_numpy(False)])
            feature_chunks.append(feature_ids.drop_null().to_numpy())
        return np.concatenate(word_chunks), np.concatenate(feature_chunks)


def _score_batch(
    texts: pa.Array, model: ToxicityModel, threshold: float, sentence_threshold: float
) -> pa.StructArray:
    sentences = _Sentences.of(texts)
    word_ids, feature_ids = sentences.matches(model.features)
    word_weights = np.bincount(
        word_ids, model.weights[feature_ids], len(sentences.words)
    )
    logits = model.bias + np.bincount(
        sentences.sentence, word_weights[sentences.word], len(sentences.row)
    )
    hazards = np.logaddexp(0, logits)
    sentence_scores = -np.expm1(-hazards)
    scores = np.abs(np.expm1(-np.bincount(sentences.row, hazards, len(texts))))

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, sentences.row, sentence_scores)
    cutoffs = np.where(
        scores >= threshold,
        np.minimum(max_scores, sentence_threshold),
        sentence_threshold,
    )
    offending_ids = np.flatnonzero(sentence_scores >= cutoffs[sentences.row])
    spans = _extract_spans(
        texts, sentences, offending_ids, sentence_scores[offending_ids]
    )
    return pa.StructArray.from_arrays(
        [
            scores,
            np.bincount(sentences.row, minlength=len(texts)),
            arrays.to_list_array(sentences.row[offending_ids], spans, len(texts)),
        ],
        ["score", "n_sentences", "offending"],
    )


def _extract_spans(
    texts: pa.Array, sentences: _Sentences, indices: np.ndarray, scores: np.ndarray
) -> pa.Array:
    """Return the selected sentences, stripped of surrounding whitespace, with character offsets."""
    data, offsets = arrays.to_byte_buffer(texts)
    starts, snippets = [], []
    current_row, byte_offset, char_offset = -1, 0, 0
    for row, start, end in zip(
        sentences.row[indices], sentences.start[indices], sentences.end[indices]
    ):
        if row != current_row:
            current_row = row
            byte_offset = offsets[row]
            char_offset = 0
        char_offset += len(data[byte_offset:start].tobytes().decode(errors="replace"))
        byte_offset = start
        snippet = data[start:end].tobytes().decode(errors="replace")
        starts.append(char_offset + len(snippet) - len(snippet.lstrip()))
        snippets.append(snippet.strip())
    snippets = pa.array(snippets, pa.string())
    return pa.StructArray.from_arrays(
        [
            pa.array(starts, pa.int64()),
            pc.utf8_length(snippets).cast(pa.int64()),
            scores,
            snippets,
        ],
        ["start", "length", "score", "text"],
    )


def _select_candidate_features(sample_df: DataFrame) -> np.ndarray:
    """Return the features that are much more frequent in toxic texts than in clean ones."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_range in arrays.iter_row_ranges(batch["text"]):
                yield from _count_features(batch[row_range]).to_batches()

    bytes_by_label = dict(
        sample_df.groupBy("toxic").agg(F.sum(octet_length("text"))).collect()
    )
    expected_count = col("clean") * bytes_by_label.get(1, 0) / bytes_by_label.get(0, 1)
    candidates_df = (
        sample_df.mapInArrow(count_partition, "key bigint, toxic double, clean double")
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            col("toxic") >= greatest(lit(_MIN_TOXIC_COUNT), _MIN_LIFT * expected_count)
        )
    )
    return np.sort(candidates_df.select("key").toArrow()["key"].to_numpy()).view(
        np.uint64
    )


def _count_features(batch: pa.RecordBatch) -> pa.Table:
    sentences = _Sentences.of(arrays.plain(batch["text"]))
    labels = batch["toxic"].to_numpy()[sentences.row[sentences.sentence]]
    toxic_counts, clean_counts = (
        np.bincount(sentences.word, labels == label, len(sentences.words)).astype(float)
        for label in (1, 0)
    )
    feature_counts = pa.concat_tables(
        pa.table(
            {
                "key": keys.view(np.int64),
                "toxic": toxic_counts[word_ids],
                "clean": clean_counts[word_ids],
            }
        )
        for word_ids, keys in sentences.features()
    )
    totals = feature_counts.group_by("key", use_threads=False).aggregate(
        [("toxic", "sum"), ("clean", "sum")]
    )
    return totals.rename_columns({"toxic_sum": "toxic", "clean_sum": "clean"})


@dataclass(frozen=True)
class _Bags:
    """Labelled documents, encoded as sparse occurrences of the candidate features.

    Attributes:
        toxic: Label of each document.
        row: Document index of each sentence.
        sentence: Sentence index of each occurrence.
        feature: Feature index of each occurrence.
    """

    toxic: np.ndarray
    row: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray

    @classmethod
    def of(cls, sample_df: DataFrame, features: np.ndarray) -> "_Bags":
        @arrow_udf("sentences bigint, sentence array<int>, feature array<int>")
        def featurize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in arrays.iter_text_slices(batches):
                yield _find_feature_occurrences(texts, features)

        bags = sample_df.select(
            "toxic", xxhash64("toxic", "text").alias("order"), featurize_udf("text")
        )
        bags = bags.toDF("toxic", "order", "bag").toArrow().sort_by("order")
        sentence_counts, sentence_ids, feature_ids = (
            bags["bag"].combine_chunks().flatten()
        )
        offsets = arrays.lengths_to_offsets(sentence_counts.to_numpy())
        base_offsets = offsets[sentence_ids.value_parent_indices().to_numpy()]
        return cls(
            bags["toxic"].to_numpy() == 1,
            arrays.offsets_to_row_ids(offsets),
            base_offsets + sentence_ids.flatten().to_numpy(),
            feature_ids.flatten().to_numpy(),
        )

    def gradient(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the negative log-likelihood gradient for each weight, followed by the bias."""
        logits = bias + np.bincount(self.sentence, weights[self.feature], len(self.row))
        odds = np.exp(np.minimum(logits, 50))
        hazard = np.bincount(self.row, np.log1p(odds), len(self.toxic)).clip(1e-9, 50)
        grad_hazard = np.where(self.toxic, -1 / np.expm1(hazard), 1)
        grad_logits = grad_hazard[self.row] * odds / (1 + odds)
        grad_weights = np.bincount(
            self.feature, grad_logits[self.sentence], len(weights)
        )
        return np.append(grad_weights, grad_logits.sum())


def _find_feature_occurrences(texts: pa.Array, features: np.ndarray) -> pa.StructArray:
    """Return each text's sentence count and the sentence and feature index of every match."""
    sentences = _Sentences.of(texts)
    word_ids, feature_ids = sentences.matches(features)
    matches = pa.table({"word": word_ids.astype(np.int32), "feature": feature_ids})
    tokens = pa.table({"word": sentences.word, "sentence": sentences.sentence})
    occurrences = tokens.join(matches, "word", join_type="inner", use_threads=False)
    occurrences = occurrences.sort_by(
        [("sentence", "ascending"), ("feature", "ascending")]
    )
    counts = np.bincount(sentences.row, minlength=len(texts))
    sentence_ids = occurrences["sentence"].to_numpy()
    row_ids = sentences.row[sentence_ids]
    local_sentence_ids = (
        sentence_ids - arrays.lengths_to_offsets(counts)[row_ids]
    ).astype(np.int32)
    index_arrays = local_sentence_ids, occurrences["feature"].to_numpy()
    list_arrays = [
        arrays.to_list_array(row_ids, values, len(texts)) for values in index_arrays
    ]
    return pa.StructArray.from_arrays(
        [counts, *list_arrays], ["sentences", "sentence", "feature"]
    )


def _fit_noisy_or(
    bags: _Bags, features: np.ndarray, penalty: float, steps: int
) -> ToxicityModel:
    """Maximise the L1-penalised noisy-or likelihood with Adam, projecting weights to be >= 0."""
    # The bias is the last parameter.
    lower_bounds = np.append(np.zeros(len(features)), _LOWEST_BIAS)
    parameters = np.append(np.zeros(len(features)), _FIRST_BIAS)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gradient = bags.gradient(parameters[:-1], parameters[-1])
        gradient[:-1] += penalty
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-9)
        )
        parameters = np.maximum(
            parameters - 0.4 * (1.02 - step / steps) * update, lower_bounds
        )
    is_nonzero = parameters[:-1] > 0
    return ToxicityModel(
        features[is_nonzero], parameters[:-1][is_nonzero], float(parameters[-1])
    )
