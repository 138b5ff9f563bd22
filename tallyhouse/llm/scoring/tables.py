"""Count the keys extracted from texts, and sum lookup table values over each text's keys.

Lookup tables grow with the corpus, so only a bounded number of their most frequent keys is
broadcast. This resolves nearly all occurrences map-side. The remaining occurrences go through a
join, which is free of skew because the hot keys are excluded.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from tallyhouse.llm.support import arrays
from tallyhouse.llm.support.frames import stored

Keys = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]
"""Yields the row index and int64 key of each occurrence in a batch of texts, ordered by row."""

_PENDING_KEYS = 1_500_000


@dataclass(frozen=True)
class LookupTable:
    """A materialized table of `key`, `occurrences` and `value`, with its key extractor."""

    rows: DataFrame
    keys_of: Keys


def count_keys(texts: DataFrame, key_fn: Keys) -> DataFrame:
    """Return each `key` with its `occurrences` in all texts and its `count` where `train` is true.

    Each task pre-aggregates its counts in bounded memory before the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for counts in _partial_counts(batches, key_fn):
            buffer.append(counts)
            buffered_rows += len(counts)
            if buffered_rows >= _PENDING_KEYS:
                buffer = [_merge_counts(buffer)]
                buffered_rows = len(buffer[0])
                if buffered_rows >= _PENDING_KEYS // 2:
                    yield from buffer.pop().to_batches(100_000)
                    buffered_rows = 0
        if buffer:
            yield from _merge_counts(buffer).to_batches(100_000)

    return (
        texts.select("text", "train")
        .mapInArrow(count_partition, "key bigint, occurrences bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("count").alias("count"))
    )


def sum_values(
    texts: DataFrame, tables: dict[str, LookupTable], broadcast_keys: int
) -> DataFrame:
    """Return each `row` of `texts` with one struct per table, aggregated over its text's keys.

    Each struct holds the number of keys (`keys`), the number found in the table (`known`), and the
    sum of their values (`total`).
    """
    broadcasts = [
        (_broadcast_frequent_keys(table.rows, broadcast_keys), table.keys_of)
        for table in tables.values()
    ]
    partial_sums = stored(
        texts.select("row", _sum_frequent_keys(broadcasts).alias("head")).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    result = partial_sums.select(
        "row", "row_no", "head.keys", "head.known", "head.total"
    )
    total_exprs = []
    for i, (name, table) in enumerate(tables.items()):
        rare_sums = (
            partial_sums.select("row_no", explode(col("head.rare")[i]).alias("key"))
            .join(table.rows, "key")
            .groupBy("row_no")
            .agg(count("*").alias(f"known_{i}"), F.sum("value").alias(f"total_{i}"))
        )
        result = result.join(rare_sums, "row_no", "left")
        total_exprs.append(
            f"struct(keys[{i}] AS keys, known[{i}] + nvl(known_{i}, 0) AS known,"
            f" total[{i}] + nvl(total_{i}, 0) AS total) AS {name}"
        )
    return result.selectExpr("row", *total_exprs)


def _partial_counts(
    batches: Iterator[pa.RecordBatch], key_fn: Keys
) -> Iterator[pa.Table]:
    for batch in batches:
        for rows in arrays.iter_row_ranges(batch["text"]):
            texts = arrays.plain(batch["text"][rows])
            train_flags = batch["train"][rows].to_numpy(False)
            for is_train in (True, False):
                for _, keys in key_fn(texts.filter(train_flags == is_train)):
                    keys, counts = np.unique(keys, return_counts=True)
                    yield pa.table(
                        {"key": keys, "occurrences": counts, "count": counts * is_train}
                    )


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("key", use_threads=False)
    sums = grouped.aggregate([("occurrences", "sum"), ("count", "sum")])
    return sums.rename_columns({"occurrences_sum": "occurrences", "count_sum": "count"})


def _broadcast_frequent_keys(table: DataFrame, limit: int) -> Broadcast:
    """Broadcast up to `limit` of the most frequent keys and their values."""
    frequency_bucket = floor(4 * log2("occurrences"))
    min_bucket, num_selected = None, 0
    for bucket, bucket_size in sorted(
        table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if num_selected + bucket_size > limit:
            break
        min_bucket = bucket
        num_selected = num_selected + bucket_size
    frequent_rows = (
        table.where(frequency_bucket >= lit(min_bucket))
        .select("key", "value")
        .toArrow()
    )
    return table.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_rows.columns]
    )


def _sum_frequent_keys(broadcasts: Sequence[tuple[Broadcast, Keys]]) -> Column:
    """For each table, sum the values of a text's broadcast keys and list the other keys as `rare`."""

    @arrow_udf(
        "array<struct<keys bigint, known bigint, total double, rare array<bigint>>>"
    )
    def frequent_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookups = [
            (pd.Index(broadcast.value[0]), np.append(broadcast.value[1], 0), key_fn)
            for broadcast, key_fn in broadcasts
        ]
        for texts in arrays.iter_text_slices(batches):
            results = pa.concat_arrays(
                [_lookup_values(texts, *lookup) for lookup in lookups]
            )
            text_order = np.arange(len(results)).reshape(len(lookups), -1).T.ravel()
            yield arrays.to_list_array(
                text_order % len(texts), results.take(text_order), len(texts)
            )

    return frequent_keys("text")


def _lookup_values(
    texts: pa.Array, key_index: pd.Index, values: np.ndarray, key_fn: Keys
) -> pa.Array:
    """Look up and sum each text's values. `values` must end with 0, as missing keys index -1."""
    num_texts = len(texts)
    counts = np.zeros(num_texts, np.int64)
    totals = np.zeros(num_texts)
    rare_rows = []
    rare_keys = []
    for rows, keys in key_fn(texts):
        indices = key_index.get_indexer(keys)
        counts += np.diff(np.searchsorted(rows, np.arange(num_texts + 1)))
        totals += np.bincount(rows, values[indices], num_texts)
        missing = np.flatnonzero(indices < 0)
        rare_rows.append(rows[missing])
        rare_keys.append(keys[missing])
    rare = arrays.to_list_array(
        np.concatenate(rare_rows), np.concatenate(rare_keys), num_texts
    )
    return pa.StructArray.from_arrays(
        [counts, counts - rare.value_lengths().to_numpy(), totals, rare],
        ["keys", "known", "total", "rare"],
    )
