"""Exact Jaccard similarity self-join on word n-grams, based on PPJoin+ (Xiao et al., 2008)."""

from tallyhouse.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
    with_clusters,
)
from tallyhouse.llm.jaccard.shingles import Similarity

__all__ = [
    "Similarity",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similar_pairs",
    "with_clusters",
]
