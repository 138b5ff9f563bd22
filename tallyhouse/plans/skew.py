"""Join, repartitioning and group size helpers for skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyhouse.plans.scratch import as_table

TASK_ROWS_SETTING = "spark.tallyhouse.taskRows"
DEFAULT_TASK_ROWS = 250_000
_BUCKETS_PER_PARTITION = 64
_BITMAP_WORDS = 2**18


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a group can have to be processed in a single task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def skew_safe_join(
    fact_df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary already grouped or joined on the join key.

    Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a
    shuffle. The summary is already partitioned by the key, so it is rebalanced to force one.
    """
    return fact_df.join(summary_df.hint("rebalance"), list(on), how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter `df` to the keys in `keys_df` without shuffling `df`, allowing false positives.

    Use this before a highly selective exact join. The key hashes are broadcast as a bitmap of
    bounded size, similar to a Bloom filter, so the false positive rate rises as the bitmap fills.
    Rows with equal keys, including nulls, are kept or dropped together. `left_anti` returns the
    dropped rows instead.
    """
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in on))
    word_index = pmod(key_hash, lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), shiftrightunsigned(key_hash, 58)
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_bit_set, how)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Colocate rows by key in partitions of bounded size before an aggregation.

    When a key's rows are scattered, each task holds nearly as many partial aggregates as input rows.
    Spark does not treat partitioning by a hash bucket as partitioning by the keys, so it can still
    split any oversized partition, whether caused by a hot key or by too few shuffle partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS_PER_PARTITION * num_partitions))
    return df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")


@dataclass(frozen=True)
class GroupSizes:
    """Tracks which groups of a table fit in a single task and which need a distributed plan.

    Attributes:
        keys: The grouping columns. Null is treated as a regular key value.
        oversized: The keys of the groups that exceed `task_rows`, or None if there are none.
    """

    keys: Sequence[str]
    oversized: DataFrame | None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "GroupSizes":
        """Find the oversized groups in `df`, reading only key columns and shuffling only counts."""
        max_rows = task_rows(df.sparkSession)
        group_counts = df.groupBy(*keys).count()
        largest_group = group_counts.select("count").orderBy(desc("count")).first()
        if largest_group is None or largest_group["count"] <= max_rows:
            return cls(keys, None)
        oversized = group_counts.filter(col("count") > max_rows).select(
            struct(*keys).alias("_group")
        )
        return cls(keys, as_table(oversized))

    @property
    def all_fit(self) -> bool:
        """Whether every group fits in a single task."""
        return self.oversized is None

    def small(self, df: DataFrame) -> DataFrame:
        """Return the rows in groups that fit in a single task."""
        return df if self.all_fit else self._match(df, "left_anti")

    def large(self, df: DataFrame) -> DataFrame:
        """Return the rows in oversized groups."""
        return df.limit(0) if self.all_fit else self._match(df, "left_semi")

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.oversized, struct(*self.keys) == col("_group"), how)
