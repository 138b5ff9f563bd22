"""Byte-level context-tree weighting (CTW), following Willems, Shtarkov and Tjalkens (1995).

Each byte is decomposed into eight binary decisions, each with a context tree over the preceding
bytes. A node with a zeros and b ones has the Krichevsky-Trofimov probability Pe(a, b) and the
weighted probability Pw = (Pe + the product of its children's Pw) / 2. The next bit is predicted by
traversing down from the root: each node contributes its own estimate with weight Pe / (2 Pw) and
passes the remaining weight to deeper nodes.

Pe depends only on counts, not on symbol order, so the tree is stored as one table per depth with
one row per n-gram. An n-gram's key packs the context, with its most recent byte in the highest
bits, followed by the predicted byte. Aggregations run bottom-up to the root, then joins run
top-down. A context has at most 256 n-grams and an n-gram at most 256 children, so there are no hot
keys, however frequent an n-gram is in the corpus.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tallyhouse.llm.scoring.tables import LookupTable, count_keys
from tallyhouse.llm.support import arrays
from tallyhouse.llm.support.frames import stored

MAX_DEPTH = 6
_GRAMS_PER_TASK = 100_000
_BIT_POSITIONS = range(8)
_PARENT_KEY_EXPR = "shiftleft(shiftright(key, 16), 8) | (key & 255)"
_LOG_GAMMA_TABLE_SIZE = 4096
_LOG_GAMMA_OF_HALVES = np.array(
    [0.0, *(math.lgamma(n / 2) for n in range(1, _LOG_GAMMA_TABLE_SIZE))]
)


def fit_context_tree(texts: DataFrame, depth: int) -> LookupTable:
    """Fit a context tree on the ASCII-lowercased `text` of rows where `train` is true.

    Returns:
        A lookup table mapping every n-gram in any text to the natural log probability of its last
        byte given the preceding `depth` bytes. The end of a text counts as a byte.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}.")

    def extract_ngrams(batch: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, ngrams in arrays.iter_byte_ngrams(pc.ascii_lower(batch)):
            keys = arrays.truncate_ngrams(
                ngrams << np.uint64(8), depth + 1
            ) & ~np.uint64(255)
            yield rows, (keys | arrays.truncate_ngrams(ngrams, 1)).view(np.int64)

    counts = stored(count_keys(texts, extract_ngrams))
    levels = [stored(_compute_level_weights(counts, counts.count()))]
    for _ in range(depth):
        levels.append(
            stored(_compute_level_weights(_parents(levels[-1]), levels[-1].count()))
        )
    log_prob_expr = " + ".join(f"ln(own_{bit})" for bit in _BIT_POSITIONS)
    leaves = reduce(_propagate_weights, reversed(levels))
    return LookupTable(
        stored(leaves.selectExpr("key", "occurrences", f"{log_prob_expr} AS value")),
        extract_ngrams,
    )


def _compute_level_weights(level: DataFrame, max_ngrams: int) -> DataFrame:
    """Compute per-bit `own`, `rest` and `weighted` columns for the n-grams at one depth.

    A node assigns its bit the probability `own` + `rest` * (the probability from deeper nodes).
    The sum of `weighted` over a node's n-grams is its log Pw.
    """
    num_partitions = 1 + max_ngrams // _GRAMS_PER_TASK
    weight_fields = [
        f"{name}_{bit} double"
        for bit in _BIT_POSITIONS
        for name in ("own", "rest", "weighted")
    ]
    return (
        level.withColumn(
            "task", expr(f"pmod(hash(shiftright(key, 8)), {num_partitions})")
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task")
        .applyInArrow(
            _compute_context_weights,
            f"key bigint, occurrences bigint, count bigint, {', '.join(weight_fields)}",
        )
    )


def _parents(children: DataFrame) -> DataFrame:
    """Aggregate n-grams into their parents, which have one less byte of context."""
    sum_columns = [
        "occurrences",
        "count",
        *(f"weighted_{bit}" for bit in _BIT_POSITIONS),
    ]
    return children.groupBy(expr(_PARENT_KEY_EXPR).alias("key")).agg(
        *(F.sum(c).alias(c) for c in sum_columns)
    )


def _propagate_weights(above: DataFrame, level: DataFrame) -> DataFrame:
    """Join `level` to its parent level to accumulate `own` and `rest` from the root down."""
    parents = above.select(struct("*").alias("up"))
    return level.join(parents, expr(f"({_PARENT_KEY_EXPR}) = up.key")).selectExpr(
        "key",
        "occurrences",
        *(
            f"up.own_{bit} + up.rest_{bit} * own_{bit} AS own_{bit}"
            for bit in _BIT_POSITIONS
        ),
        *(f"up.rest_{bit} * rest_{bit} AS rest_{bit}" for bit in _BIT_POSITIONS),
    )


def _compute_context_weights(contexts: pa.Table) -> pa.Table:
    contexts = contexts.sort_by("key")
    ngrams = contexts["key"].to_numpy()
    counts = contexts["count"].to_numpy()
    columns = {name: contexts[name] for name in ("key", "occurrences", "count")}
    for bit in _BIT_POSITIONS:
        is_node_start = arrays.is_run_start(ngrams >> (8 - bit))
        node_ids = np.cumsum(is_node_start) - 1
        is_one = (ngrams >> (7 - bit)) & 1
        totals = np.bincount(node_ids, counts)
        ones = np.bincount(node_ids, counts * is_one)
        log_pe = _log_kt_estimate(totals - ones, ones)
        log_pw = log_pe
        child_weight = np.zeros(len(ngrams))
        if f"weighted_{bit}" in contexts.column_names:
            children_log_pw = np.bincount(
                node_ids, contexts[f"weighted_{bit}"].to_numpy()
            )
            log_pw = np.logaddexp(log_pe, children_log_pw) - math.log(2)
            child_weight = np.exp(-np.logaddexp(0, log_pe - children_log_pw))[node_ids]
        bit_counts = np.where(is_one, ones[node_ids], (totals - ones)[node_ids])
        columns[f"own_{bit}"] = (
            (1 - child_weight) * (bit_counts + 0.5) / (totals[node_ids] + 1)
        )
        columns[f"rest_{bit}"] = child_weight
        columns[f"weighted_{bit}"] = np.where(is_node_start, log_pw[node_ids], 0)
    return pa.table(columns)


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability for the given counts of zeros and ones."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma elementwise. Values must be positive multiples of 0.5."""
    indices = (2 * values).astype(np.int64)
    result = _LOG_GAMMA_OF_HALVES.take(indices, mode="clip")
    out_of_range = indices >= _LOG_GAMMA_TABLE_SIZE
    result[out_of_range] = [math.lgamma(value) for value in values[out_of_range]]
    return result
