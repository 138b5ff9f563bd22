"""Quality filtering with count heuristics and a hashed n-gram likelihood ratio, in Spark SQL.

Two multinomials over hashed n-grams are estimated, one from trusted documents and one from the
whole raw corpus, as in Xie et al., "Data Selection via Importance Resampling" (2023). A document's
score is the mean of log(trusted probability / raw probability) over its n-grams. Low-quality text
consists of n-grams found in the corpus but not in trusted documents, so it scores well below zero.

Each word produces three n-grams: its unigram, the bigram it starts, and its two-byte suffix. Case
and punctuation are preserved because they often distinguish low-quality text.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    flatten,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.columns import evaluate_once, nested_literal, let_bind
from tallyhouse.llm.support.frames import broadcast_if_small, stored, expand_struct

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_GRAMS_PER_WORD = 3
MAX_BUCKETS = 1 << 20


def fit_likelihood_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    buckets: int = 1 << 16,
    smoothing: float = 2.0,
) -> list[float]:
    """Compute the log likelihood ratio of each hash bucket in one pass over all documents.

    Each task shuffles one row per bucket, and only the bucket totals are collected to the driver.

    Args:
        docs: The raw corpus, with `doc_id` and `text`. Duplicate rows are each counted.
        trusted: The `doc_id` of each document known to be high quality. Null and duplicate IDs
            are ignored. If there are none, every ratio is 1.
        buckets: The number of hash buckets, at most `MAX_BUCKETS`. Collisions with clean n-grams
            dilute the signal, so rarer low-quality text needs more buckets to be detected.
        smoothing: The pseudocount added to each trusted bucket. Raw buckets get a proportional
            pseudocount, so an unseen n-gram is neutral.
    """
    if not 0 < buckets <= MAX_BUCKETS or smoothing <= 0:
        raise ValueError(
            f"buckets must be from 1 to {MAX_BUCKETS}, and smoothing positive."
        )
    trusted_ids = stored(trusted.select("doc_id", lit(1).alias("trusted")).distinct())
    word = col("word")
    bucket_counts = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(trusted_ids), "doc_id", "left")
        .select("trusted", _split_words().alias("word"))
        .select(
            "trusted",
            inline_outer(arrays_zip(word, _drop_first(word, 1).alias("following"))),
        )
        .filter(word.isNotNull())
        .select(
            "trusted",
            stack(lit(_GRAMS_PER_WORD), *_ngram_hashes(word, col("following"))),
        )
        .groupBy(pmod("col0", lit(buckets)).alias("bucket"))
        .agg(F.count("trusted").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in bucket_counts) / max(
        1, sum(row.raw for row in bucket_counts)
    )
    log_ratios = [0.0] * buckets
    for row in bucket_counts:
        ratio = (row.trusted + smoothing) / (row.raw * trusted_fraction + smoothing)
        log_ratios[row.bucket] = round(math.log(ratio), 4)
    return log_ratios


def evaluate_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    *,
    threshold: float = -0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute quality metrics over each full `text` and flag the rows to keep, without a shuffle.

    Words are delimited by ASCII whitespace. A null text has no words, so its counts and score
    are 0. A score equal to `threshold` passes.

    Returns:
        `docs` with these columns added:

        - `n_words` and `word_chars`: the number of words and their total length;
        - `n_symbols`: the number of characters in `#*$%&|<>`;
        - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
        - `n_repeat_words`: the number of words covered by a repeated word trigram;
        - `base_failed`: whether there are too few words or too high a share of repeated words;
        - `log_ratio`: the score;
        - `kept`: whether `base_failed` is false and the score is at least `threshold`.
    """
    weights = nested_literal(list(log_ratios), "array<double>")
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))

    def score_word(word: Column, next_word: Column) -> Column:
        buckets = (
            pmod(ngram_hash, lit(len(log_ratios)))
            for ngram_hash in _ngram_hashes(word, next_word)
        )
        return reduce(add, (weights[bucket] for bucket in buckets))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let_bind(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        word_scores = zip_with(words, _drop_first(words, 1), score_word)
        total = aggregate(word_scores, lit(0.0), lambda acc, x: acc + x)
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            (total / greatest(size(words), lit(1)) / _GRAMS_PER_WORD).alias(
                "log_ratio"
            ),
        )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return expand_struct(
        docs, evaluate_once(let_bind(_split_words(), compute_metrics))
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= threshold),
        }
    )


def _split_words() -> Column:
    """Split `text` on ASCII whitespace. Replacing then splitting is 3x as fast as a regex."""
    text = coalesce("text", lit(""))
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def _drop_first(items: Column, n: int) -> Column:
    return F.slice(items, n + 1, size(items))


def _ngram_hashes(word: Column, next_word: Column) -> list[Column]:
    """Hash a word's unigram, bigram and suffix. `next_word` is null for a text's last word."""
    return [
        xxhash64(word),
        xxhash64(lit(1), word, next_word),
        xxhash64(lit(2), substring(word.cast("binary"), -2, 2)),
    ]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Sorting finds duplicates in O(n log n), however repetitive the text. The first sort is on
    integers that pack a trigram's hash into the high bits and its offset into the low bits. Only
    trigrams with matching hashes are then sorted by their text, to rule out hash collisions.
    """
    bigram_hashes = zip_with(
        words, _drop_first(words, 1), lambda first, second: F.hash(first, second)
    )
    trigram_hashes = F.slice(
        zip_with(
            bigram_hashes,
            _drop_first(words, 2),
            lambda bigram, third: xxhash64(bigram, third),
        ),
        1,
        greatest(size(words) - 2, lit(0)),
    )
    packed = transform(
        trigram_hashes, lambda digest, start: shiftleft(digest, 32).bitwiseOR(start)
    )

    def unpack_trigram(trigram: Column) -> Column:
        start = trigram.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram_text = array_join(F.slice(words, start + 1, 3), " ")
        return struct(trigram_text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = zip_with(
            starts, _drop_first(starts, 1), lambda start, next_start: next_start - start
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + least(gap, lit(3)))

    candidates = _filter_duplicates_by_key(
        packed, lambda trigram: shiftright(trigram, 32)
    )
    repeated = _filter_duplicates_by_key(
        transform(array_distinct(candidates), unpack_trigram), lambda t: t.words
    )
    return let_bind(sort_array(repeated.start), count_covered_words)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a non-unique key, some of them twice. Items must sort by `key`."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def pair_if_equal(left: Column, right: Column) -> Column:
            return when(key(left) == key(right), array(left, right))

        return flatten(
            array_compact(
                zip_with(sorted_items, _drop_first(sorted_items, 1), pair_if_equal)
            )
        )

    return let_bind(sort_array(items), find_adjacent_duplicates)
