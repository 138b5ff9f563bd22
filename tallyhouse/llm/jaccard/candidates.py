"""Candidate pair generation using prefix, length and positional filtering.

Shingles are sorted by ascending document frequency over distinct texts. Two matching sets must
share a shingle in their prefixes, and their overlap cannot exceed the number of tokens left in
either set from the first common shingle onward (`remains`). The smaller set of a pair only needs a
shorter indexing prefix.

Each public function returns distinct node pairs (`low`, `high`) with a `token` they share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    least,
    log2,
    posexplode,
    size,
)

from tallyhouse.llm.jaccard.rarity import CLASSES_PER_DOUBLING
from tallyhouse.llm.jaccard.shingles import Similarity
from tallyhouse.plans.skew import skew_safe_join

_CELL_KEY = ["token", "other_component", "other_size"]


def all_candidates(token_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return all pairs that pass the filters."""
    probes = _explode_prefixes(token_sets, similarity)
    return _build_candidate_pairs(
        probes.join(_build_prefix_index(probes, similarity), "token"), similarity
    )


def hub_candidates(token_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each set only with hubs: the most representative set per token and size class.

    The number of pairs is linear in the size of a near-duplicate group, yet they connect most of
    the group.
    """
    probes = _explode_prefixes(token_sets, similarity)
    size_class = floor(log2("other_size") * CLASSES_PER_DOUBLING)
    hub = expr(
        "max(struct(other_remains / other_size, other_node, other_size, other_remains)) AS hub"
    )
    hubs = (
        _build_prefix_index(probes, similarity)
        .groupBy("token", size_class)
        .agg(hub)
        .select("token", "hub.other_node", "hub.other_size", "hub.other_remains")
    )
    return _build_candidate_pairs(
        skew_safe_join(probes, hubs, ["token"], "inner"), similarity
    )


def cross_component_candidates(
    token_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return all pairs that pass the filters and span two different `component` values.

    Probes are first joined to the index aggregated into cells by token, component and size. Only
    cells that pass the filters are expanded to their members, so pairs within a component are never
    generated, regardless of its size.
    """
    probes = _explode_prefixes(token_sets, similarity)
    prefix_index = _build_prefix_index(probes, similarity)
    cells = prefix_index.groupBy(*_CELL_KEY).agg(
        F.max("other_remains").alias("other_remains")
    )
    matched_cells = (
        skew_safe_join(probes, cells, ["token"], "inner")
        .filter("component != other_component AND other_size <= size")
        .filter(_passes_filters(similarity))
        .drop("other_remains")
    )
    return _build_candidate_pairs(
        matched_cells.join(prefix_index, _CELL_KEY), similarity
    )


def _explode_prefixes(token_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per prefix `token`, with `remains` counting it and all later tokens."""
    min_overlap = expr(f"({similarity.percent} * size + 99) DIV 100")
    prefix = F.slice("tokens", 1, (size("tokens") - min_overlap + 1).cast("int"))
    return (
        token_sets.withColumns(
            {"shared": size("tokens").cast("bigint"), "tokens": prefix}
        )
        .select("*", posexplode("tokens").alias("place", "token"))
        .withColumn("remains", expr("shared - place"))
        .drop("tokens", "shared", "place")
    )


def _build_prefix_index(probes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each set's indexing prefix, with `other_` prepended to all columns except `token`.

    Any matching set of equal or greater size must share a token with this prefix.
    """
    indexed = probes.filter(
        similarity.is_enough(col("remains"), col("size"), col("size"))
    )
    return indexed.toDF(
        *(name if name == "token" else f"other_{name}" for name in probes.columns)
    )


def _passes_filters(similarity: Similarity) -> Column:
    sizes = col("size"), col("other_size")
    length_filter = similarity.may_be_enough(least(*sizes), greatest(*sizes))
    positional_filter = similarity.is_enough(least("remains", "other_remains"), *sizes)
    return length_filter & positional_filter


def _build_candidate_pairs(joined: DataFrame, similarity: Similarity) -> DataFrame:
    node_cols = "node", "other_node"
    return (
        joined.filter("node != other_node")
        .filter(_passes_filters(similarity))
        .groupBy(least(*node_cols).alias("low"), greatest(*node_cols).alias("high"))
        .agg(F.min("token").alias("token"))
    )
