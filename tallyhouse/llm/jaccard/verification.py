"""Candidate pair verification: suffix filtering followed by exact overlap computation."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.jaccard.shingles import Similarity

_SUFFIX_DEPTH = 3


def verify(pairs: DataFrame, ordered: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `low`, `high` and `jaccard` per candidate pair, with null below the threshold."""

    @arrow_udf("double")
    def compute_jaccard(
        token: pa.Array,
        size: pa.Array,
        tokens: pa.Array,
        other_size: pa.Array,
        other_tokens: pa.Array,
    ) -> pa.Array:
        size = size.to_numpy()
        other_size = other_size.to_numpy()
        min_overlap = similarity.needed(size, other_size)
        overlap = filtered_overlaps(
            Spans.of(tokens), Spans.of(other_tokens), token.to_numpy(), min_overlap
        )
        return pa.array(
            overlap / (size + other_size - overlap), mask=overlap < min_overlap
        )

    low_df = ordered.selectExpr("node AS low", "size", "tokens")
    high_df = ordered.selectExpr(
        "node AS high", "size AS other_size", "tokens AS others"
    )
    jaccard_col = compute_jaccard(
        "token", "size", "tokens", "other_size", "others"
    ).alias("jaccard")
    return (
        pairs.join(low_df, "low")
        .join(high_df, "high")
        .select("low", "high", jaccard_col)
    )


@dataclass(frozen=True)
class Spans:
    """One sorted token set per pair in a batch, stored as index ranges into a shared array."""

    tokens: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Spans":
        """Create spans from sorted lists without copying their tokens."""
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        return cls(token_lists.values.to_numpy(), offsets[:-1], offsets[1:])

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each span."""
        return self.ends - self.starts

    def split(self, pivots: np.ndarray) -> tuple["Spans", np.ndarray, "Spans"]:
        """Split each span at its pivot into (tokens before, pivot found, tokens after).

        The binary search is vectorized across all spans.
        """
        position = self.starts
        for power in reversed(range(int(self.sizes.max(initial=0)).bit_length())):
            probe = np.minimum(position + (1 << power), self.ends)
            position = np.where(
                self.tokens.take(probe - 1, mode="clip") < pivots, probe, position
            )
        found = (position < self.ends) & (
            self.tokens.take(position, mode="clip") == pivots
        )
        return (
            replace(self, ends=position),
            found,
            replace(self, starts=position + found),
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.starts[index] : self.ends[index]]


def filtered_overlaps(
    left: Spans, right: Spans, shared_tokens: np.ndarray, min_overlap: np.ndarray
) -> np.ndarray:
    """Return each pair's exact overlap, or 0 if its upper bound is below `min_overlap`.

    `shared_tokens` holds one token per pair that is known to occur in both sets.
    """
    left_prefix, _, left_suffix = left.split(shared_tokens)
    right_prefix, _, right_suffix = right.split(shared_tokens)
    prefix_bound = np.minimum(left_prefix.sizes, right_prefix.sizes)
    passes_filter = (
        prefix_bound + 1 + suffix_overlap_bounds(left_suffix, right_suffix)
        >= min_overlap
    )
    overlaps = np.zeros(len(shared_tokens), np.int64)
    for i in np.flatnonzero(passes_filter).tolist():
        left_set, right_set = left[i], right[i]
        overlaps[i] = np.count_nonzero(
            right_set.take(right_set.searchsorted(left_set), mode="clip") == left_set
        )
    return overlaps


def suffix_overlap_bounds(
    left: Spans, right: Spans, depth: int = _SUFFIX_DEPTH
) -> np.ndarray:
    """Compute an upper bound on each pair's overlap using a few vectorized binary searches.

    Both sets are split recursively at the left set's median token. Only parts on the same side of
    the pivot can overlap, and by at most the size of the smaller part.
    """
    min_sizes = np.minimum(left.sizes, right.sizes)
    if depth == 0 or not min_sizes.any():
        return min_sizes
    pivots = left.tokens.take((left.starts + left.ends) // 2, mode="clip")
    before, found, after = zip(left.split(pivots), right.split(pivots))
    bounds = suffix_overlap_bounds(*before, depth - 1) + suffix_overlap_bounds(
        *after, depth - 1
    )
    return bounds + np.logical_and(*found)
