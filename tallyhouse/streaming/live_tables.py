"""Partitioned Parquet tables for streaming upserts that rewrite only the affected partitions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.plans.scratch import as_table
from tallyhouse.sources.snapshots import (
    PARTITION_COLUMN,
    Changes,
    PartitionOverwrite,
    Snapshot,
)


def partition_by_week(date_expr: str) -> str:
    """Return a SQL expression that partitions the SQL date expression `date_expr` by week."""
    return f"unix_date({date_expr}) DIV 7"


def by_range(column: str, width: int = 1_000_000) -> str:
    """Return a SQL expression that range-partitions an increasing numeric column."""
    return f"{column} DIV {width}"


def partition_by_hash(*columns: str, buckets: int = 64) -> str:
    """Return a SQL expression for hash partitioning, for tables that do not grow over time."""
    return f"pmod(xxhash64({', '.join(columns)}), {buckets})"


@dataclass(frozen=True)
class LiveTable:
    """A table with one row per `key`, partitioned by the integer SQL expression `partition`."""

    name: str
    partition: str
    key: Sequence[str]

    def read(self, tables: Snapshot, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those matching `lookup_df`, whose columns must determine the partition."""
        if lookup_df is None:
            return tables[self.name]
        # Storing the keys as a table gives Spark their size, so it can broadcast them when small.
        keys = as_table(lookup_df.distinct())
        df = self._scan(tables, self._folders(tables, self._partitions_of(keys)))
        return df.join(keys, keys.columns, "left_semi").select(df.columns)

    def read_onwards(self, tables: Snapshot, start_df: DataFrame) -> DataFrame:
        """Read all partitions starting from the lowest one that a row of `start_df` maps to."""
        min_partition = min(self._partitions_of(start_df), default=float("inf"))
        paths = tables.tables[self.name].paths
        return self._scan(
            tables,
            [path for path in paths if _parse_partition_number(path) >= min_partition],
        )

    def upsert(
        self, tables: Snapshot, df: DataFrame, former: DataFrame | None = None
    ) -> Changes:
        """Return the changes that upsert `df` into the table by key.

        Args:
            tables: The current snapshot.
            df: The rows to upsert, with unique keys.
            former: Additional rows to delete, such as those whose new version is in another
                partition. Only the columns that determine the key and partition are required.
        """
        replaced_paths = []
        if self.name in tables:
            df, key = as_table(df), list(self.key)
            delete_keys = self._located(df).select(*key, PARTITION_COLUMN)
            if former is not None:
                delete_keys = as_table(
                    delete_keys.union(
                        self._located(former).select(*key, PARTITION_COLUMN)
                    )
                )
            affected_partitions = [
                row[PARTITION_COLUMN]
                for row in delete_keys.select(PARTITION_COLUMN).distinct().collect()
            ]
            replaced_paths = self._folders(tables, affected_partitions)
            df = df.unionByName(
                self._scan(tables, replaced_paths).join(delete_keys, key, "left_anti")
            )
        return Changes(
            partitions={
                self.name: PartitionOverwrite(self._located(df), replaced_paths)
            }
        )

    def _located(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, expr(self.partition))

    def _partitions_of(self, df: DataFrame) -> list[int]:
        return [row[0] for row in df.selectExpr(self.partition).distinct().collect()]

    def _folders(self, tables: Snapshot, partitions: Iterable[int]) -> list[str]:
        partition_set = set(partitions)
        return [
            path
            for path in tables.tables[self.name].paths
            if _parse_partition_number(path) in partition_set
        ]

    def _scan(self, tables: Snapshot, paths: list[str]) -> DataFrame:
        return tables.spark.read.schema(tables.tables[self.name].schema).parquet(*paths)


def _parse_partition_number(path: str) -> int:
    return int(path.rpartition("=")[2])
