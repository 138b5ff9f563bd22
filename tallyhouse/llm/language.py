"""Two-stage language identification: predict the family, then the language within it.

Both stages use majority voting over one-vs-one linear support vector machines (SVMs). Each
second-stage SVM is trained on just two related languages, so its weights focus on the features
that distinguish them.

A text's features are the square roots of the relative frequencies of its hashed byte n-grams.
The feature vector has unit norm and a fixed dimension regardless of text length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyhouse.llm.support import arrays
from tallyhouse.llm.support.frames import sample_per_class, expand_struct

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages, by family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

_GRAM_BYTES = (2, 4)
_BUCKET_BITS = 12
_NUM_BUCKETS = 1 << _BUCKET_BITS
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_BATCH = 512
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class OneVsOneSVM:
    """One linear SVM per pair of `classes`. A positive margin favours the pair's first class."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, row_ids: np.ndarray, labels: np.ndarray, cost: float
    ):
        """Train on the rows of `features` and `labels` selected by `row_ids`."""
        classes, weights = np.unique(labels[row_ids]), []
        for first, second in combinations(classes, 2):
            pair_rows = row_ids[np.isin(labels[row_ids], [first, second])]
            weights.append(
                _fit_svm(features, pair_rows, labels[pair_rows] == first, cost)
            )
        return cls(classes, np.array(weights, np.float32).reshape(-1, _NUM_BUCKETS))

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and a confidence based on its minimum margin.

        Ties are broken by the largest minimum margin, then by class name.
        """
        shape = len(features), len(self.classes)
        votes = np.zeros(shape)
        min_margins = np.full(shape, np.inf)
        margins = features @ self.weights.T
        for margin, (first, second) in zip(margins.T, combinations(range(shape[1]), 2)):
            for class_idx, class_margin in ((first, margin), (second, -margin)):
                votes[:, class_idx] += class_margin > 0
                min_margins[:, class_idx] = np.minimum(
                    min_margins[:, class_idx], class_margin
                )
        confidence = (1 + np.tanh(2 * min_margins)) / 2
        best_idx = (votes + confidence / 2).argmax(axis=1)
        return self.classes[best_idx], confidence[np.arange(shape[0]), best_idx]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (`families`) and one language classifier per family (`within`)."""

    families: OneVsOneSVM
    within: dict[str, OneVsOneSVM]


def fit_language_model(
    docs: DataFrame,
    *,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
    max_rows: int = 4000,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of a bounded sample of documents.

    Rows with a null `lang` or a text without letters are ignored, and duplicates count once.

    Args:
        docs: The labelled documents.
        families: The languages in each family. An unlisted language forms its own family.
        max_rows: The maximum sample size, split equally across languages.
        cost: The SVM penalty for margin violations (the C parameter).
    """
    labelled_df = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )

    @arrow_udf("binary")
    def encode_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_batches(batches):
            offsets = _NUM_BUCKETS * np.arange(len(texts) + 1)
            packed = arrays.to_large_binary_array(
                _extract_features(texts).astype(np.float16).ravel(), offsets
            )
            yield packed.cast(pa.binary())

    sample = (
        sample_per_class(labelled_df, "lang", ["text"], max_rows)
        .select("draw", "lang", encode_features("text").alias("features"))
        .toArrow()
    )
    order = pc.sort_indices(
        sample, [("draw", "ascending"), ("lang", "ascending")]
    ).to_pylist()
    features = np.empty((len(sample), _NUM_BUCKETS), np.float32)
    for i, row_id in enumerate(order):
        features[i] = np.frombuffer(sample["features"][row_id].as_buffer(), np.float16)
    languages = np.array(sample["lang"].to_pylist(), str)[order]
    family_by_language = {
        language: family for family in families for language in families[family]
    }
    family_labels = np.array(
        [family_by_language.get(language, language) for language in languages], str
    )
    return LanguageModel(
        OneVsOneSVM.fit(features, np.arange(len(family_labels)), family_labels, cost),
        {
            family: OneVsOneSVM.fit(
                features, np.flatnonzero(family_labels == family), languages, cost
            )
            for family in np.unique(family_labels).tolist()
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `family`, `lang_pred` and a `score` from 0 to 1, predicted from each full `text`.

    The score increases with the minimum margins of both stages; it is not a probability. Null
    texts and texts without letters get `UNDETERMINED` and 0, as do all texts if the model is empty.
    """

    @arrow_udf("family string, lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_batches(batches):
            yield _predict(texts, model)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the result.
    return expand_struct(docs, predict_language.asNondeterministic()("text"))


def _iter_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in arrays.iter_text_slices(batches):
        for start in range(0, len(texts), _ROWS_PER_BATCH):
            yield texts[start : start + _ROWS_PER_BATCH]


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = np.zeros((len(texts), _NUM_BUCKETS), np.float32)
    for row_ids, ngrams in arrays.iter_byte_ngrams(pc.utf8_lower(texts)):
        counts_view = counts[row_ids[0] : row_ids[-1] + 1].reshape(-1)
        row_starts = (row_ids - row_ids[0]) * _NUM_BUCKETS
        for size in _GRAM_BYTES:
            buckets = arrays.truncate_ngrams(ngrams, size) * _GOLDEN_RATIO >> np.uint64(
                64 - _BUCKET_BITS
            )
            counts_view += np.bincount(
                row_starts + buckets.view(np.int64), minlength=len(counts_view)
            )
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    family, language = np.full((2, len(texts)), UNDETERMINED, object)
    score = np.zeros(len(texts))
    valid_rows = np.flatnonzero(
        pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(False)
    )
    if model.within:
        features = _extract_features(texts.take(valid_rows))
        family[valid_rows], score[valid_rows] = model.families.predict(features)
        for family_name, classifier in model.within.items():
            in_family = family[valid_rows] == family_name
            language[valid_rows[in_family]], confidence = classifier.predict(
                features[in_family]
            )
            score[valid_rows[in_family]] *= confidence
    label_arrays = [pa.array(labels, pa.string()) for labels in (family, language)]
    return pa.StructArray.from_arrays(
        [*label_arrays, score], ["family", "lang_pred", "score"]
    )


def _fit_svm(
    features: np.ndarray, row_ids: np.ndarray, is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes contribute equally regardless of their size.
    """
    class_frequency = np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    ridge_terms = (class_frequency / cost).tolist()
    weights = np.zeros(_NUM_BUCKETS, np.float32)
    duals = [0.0] * len(row_ids)
    rng = np.random.default_rng(0)
    for _ in range(50):
        max_step = 0.0
        for i in rng.permutation(len(row_ids)).tolist():
            vector = features[row_ids[i]]
            gradient = (
                signs[i] * float(weights @ vector) - 1 + ridge_terms[i] * duals[i]
            )
            step = max(-gradient / (1 + ridge_terms[i]), -duals[i])
            if step:
                duals[i] += step
                weights += step * signs[i] * vector
                max_step = max(max_step, abs(step))
        if max_step < 0.01:
            break
    return weights
