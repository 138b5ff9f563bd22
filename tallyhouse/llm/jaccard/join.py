"""Find near-duplicate pairs and groups among documents with `doc_id` and `text` columns.

Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle width
forms a single shingle. Null texts and texts without words match nothing, not even their exact
duplicates. Identical texts are deduplicated before the join. Rows that share an id are each
evaluated on their own text. Rows with a null id are included but never supply a group's id.

Shingles are compared by hash; results are otherwise exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    count,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from tallyhouse.llm.jaccard import candidates
from tallyhouse.llm.jaccard.census import find_isolated_texts
from tallyhouse.llm.jaccard.rarity import sort_tokens_by_frequency
from tallyhouse.llm.jaccard.shingles import Similarity, shingle_sets
from tallyhouse.llm.jaccard.verification import verify
from tallyhouse.llm.support import arrays
from tallyhouse.llm.support.frames import broadcast_if_small, unique_column_name, stored
from tallyhouse.plans.graphs import connected_components_by_joins
from tallyhouse.plans.skew import skew_safe_join

DEFAULT_SIMILARITY = Similarity()


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Group documents into the connected components of the similarity graph.

    Returns:
        One row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
        component, including its own) and `component_size` (the number of documents).
    """
    groups = _assign_duplicate_groups(_Corpus.of(docs, similarity), similarity)
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def with_clusters(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Add a `cluster` column whose value is shared by exact and near duplicates.

    The value is the MD5 of the group's representative text, so it works even when ids are null.
    Identical texts always share a cluster, even if they have no words. Null text gets a null
    cluster.
    """
    hash_col = unique_column_name()
    representative_col = unique_column_name()
    cluster_mapping = stored(
        _group_distinct_texts(_Corpus.of(docs, similarity), similarity)
        .filter("fingerprint != first.fingerprint")
        .selectExpr("lower(hex(fingerprint))", "lower(hex(first.fingerprint))")
        .toDF(hash_col, representative_col)
    )
    joined = docs.withColumn(hash_col, md5("text")).join(
        broadcast_if_small(cluster_mapping), hash_col, "left"
    )
    return joined.withColumn("cluster", coalesce(representative_col, hash_col)).drop(
        hash_col, representative_col
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties are broken by a hash of the text, then by a hash of the whole row. Rows without words form
    their own groups, so one is kept per distinct id and text.

    Only the keys of dropped or repeated rows are used in the anti join. As long as they are small
    enough to broadcast, the remaining rows are filtered without a shuffle.
    """
    duplicate_keys = stored(
        _assign_duplicate_groups(_Corpus.of(docs, similarity), similarity)
        .groupBy(struct("doc_id", "fingerprint").alias("identity"))
        .agg(bool_or("is_first").alias("stays"), count("*").alias("repeats"))
        .filter("NOT stays OR repeats > 1")
    )
    keyed_docs = docs.select(
        struct("doc_id", _fingerprint()).alias("identity"), struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "identity", "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.isEmpty():
        tied_rows = keyed_docs.join(
            broadcast_if_small(tied_keys), "identity", "left_semi"
        )
        min_hash_row = expr("min_by(row, xxhash64(string(row)))")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("identity").agg(min_hash_row)
        )
    return deduplicated.select("row.*")


def similar_pairs(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs of distinct texts.

    A group of n near duplicates can produce about n * n / 2 pairs.

    Returns:
        Two DataFrames. The first holds the pairs as `left_id`, `right_id` and `jaccard`, with each
        text represented by its smallest document id. The second maps each `doc_id` to its
        `representative_id`.
    """
    corpus = _Corpus.of(docs, similarity)
    candidate_pairs = candidates.all_candidates(corpus.ordered, similarity)
    matches = _filter_matched_pairs(
        stored(verify(candidate_pairs, corpus.ordered, similarity))
    )
    id_lookup = corpus.texts.join(corpus.sets, "fingerprint")
    for side in ("low", "high"):
        matches = matches.join(
            id_lookup.selectExpr(f"node AS {side}", f"first_id AS {side}_id"), side
        )
    members = corpus.members.join(corpus.texts, "fingerprint")
    return (
        matches.selectExpr(
            "least(low_id, high_id) AS left_id",
            "greatest(low_id, high_id) AS right_id",
            "jaccard",
        ),
        members.selectExpr("doc_id", "first_id AS representative_id"),
    )


@dataclass(frozen=True)
class _Corpus:
    """Precomputed inputs to the similarity join.

    Attributes:
        members: Each document's `doc_id` and text `fingerprint`.
        texts: Each distinct `fingerprint`, with its smallest id (`first_id`) and document count
            (`copies`).
        isolated: The `fingerprint` and `size` of texts that have no candidates.
        sets: The `fingerprint`, `node` id, `size` and `shingles` of all other texts.
        ordered: The sets that could match, as returned by `sort_tokens_by_frequency`.
    """

    members: DataFrame
    texts: DataFrame
    isolated: DataFrame
    sets: DataFrame
    ordered: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, similarity: Similarity) -> "_Corpus":
        hashed_docs = docs.select(
            "doc_id", _fingerprint(), coalesce("text", lit("")).alias("text")
        )
        members = stored(
            hashed_docs.selectExpr(
                "doc_id", "fingerprint", "octet_length(text) AS bytes"
            )
        )
        text_bytes = members.agg(F.sum("bytes")).first()[0] or 0
        texts = members.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
        isolated = stored(find_isolated_texts(hashed_docs, text_bytes, similarity))
        non_isolated = stored(
            texts.select("fingerprint").join(isolated, "fingerprint", "left_anti")
        )
        sets = stored(
            hashed_docs.join(
                broadcast_if_small(non_isolated), "fingerprint", "left_semi"
            )
            .select("fingerprint", "text")
            .distinct()
            .select("fingerprint", _shingles(similarity.words).alias("set"))
            .select("fingerprint", "set.*")
            .withColumn("node", monotonically_increasing_id())
        )
        return cls(
            members,
            texts,
            isolated,
            sets,
            stored(sort_tokens_by_frequency(sets, similarity)),
        )


def _fingerprint() -> Column:
    return unhex(md5(coalesce("text", lit("")))).alias("fingerprint")


def _shingles(width: int) -> Column:
    @arrow_udf("slice bigint, size bigint, shingles binary")
    def shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_slices(batches):
            row_ids, hashes = shingle_sets(texts, width)
            sizes = np.bincount(row_ids, minlength=len(texts))
            slice_id = xxhash.xxh3_64_intdigest(arrays.to_byte_buffer(texts)[0]) >> 1
            packed = arrays.to_binary_array(hashes, arrays.lengths_to_offsets(sizes))
            fields = {
                "slice": np.full(len(texts), slice_id),
                "size": sizes,
                "shingles": packed,
            }
            yield pa.record_batch(fields).to_struct_array()

    return shingles_udf("text")


def _filter_matched_pairs(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter("jaccard IS NOT NULL")


def _find_connected_components(
    token_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `component` of each `node` that has at least one match.

    Hub pairs connect most of each group. All remaining cross-component candidates are then
    verified, so the components are identical to those of the full join.
    """

    def compute_components(matches: DataFrame) -> DataFrame:
        edges = matches.selectExpr("'texts' AS graph", "low", "high")
        return stored(connected_components_by_joins(edges).select("node", "component"))

    verified_pairs = stored(
        verify(
            candidates.hub_candidates(token_sets, similarity), token_sets, similarity
        )
    )
    hub_components = compute_components(_filter_matched_pairs(verified_pairs))
    labelled_sets = token_sets.join(
        broadcast_if_small(hub_components), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    unverified_pairs = candidates.cross_component_candidates(
        labelled_sets, similarity
    ).join(verified_pairs, ["low", "high"], "left_anti")
    cross_edges = _filter_matched_pairs(
        stored(verify(unverified_pairs, token_sets, similarity))
    )
    return (
        hub_components
        if cross_edges.isEmpty()
        else compute_components(
            _filter_matched_pairs(verified_pairs).union(cross_edges)
        )
    )


def _group_distinct_texts(corpus: _Corpus, similarity: Similarity) -> DataFrame:
    """Assign each distinct text to its near-duplicate group.

    Returns:
        The text's `fingerprint` and `size`, with its group's representative (`first`) and document
        count (`documents`).
    """
    sets = corpus.sets.join(
        _find_connected_components(corpus.ordered, similarity), "node", "left"
    )
    texts = stored(
        sets.select("fingerprint", "size", "component")
        .unionByName(corpus.isolated, allowMissingColumns=True)
        .join(corpus.texts, "fingerprint")
    )
    sort_key = "struct(first_id IS NULL, first_id, fingerprint)"
    components = (
        texts.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(expr(f"min({sort_key}) AS first"), F.sum("copies").alias("documents"))
    )
    matched = skew_safe_join(texts, components, ["component"], "inner")
    unmatched = texts.filter("component IS NULL")
    return matched.select("fingerprint", "size", "first", "documents").union(
        unmatched.selectExpr("fingerprint", "size", sort_key, "copies")
    )


def _assign_duplicate_groups(corpus: _Corpus, similarity: Similarity) -> DataFrame:
    """Return the columns of `near_duplicate_groups`, plus `fingerprint` and `is_first`."""
    return corpus.members.join(
        _group_distinct_texts(corpus, similarity), "fingerprint"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "size AS n_shingles",
        "if(size = 0, doc_id, first.first_id) AS component_id",
        "if(size = 0, 1, documents) AS component_size",
        "size = 0 OR doc_id <=> first.first_id AND fingerprint = first.fingerprint AS is_first",
    )
