"""Helpers for persisting intermediate results to shared storage, so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources.files import qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir
        and not current_dir.startswith(qualify_path(spark, configured_dir))
    ):
        sc.setCheckpointDir(configured_dir or _create_local_temp_dir(spark))
    return sc.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return tempfile.mkdtemp(prefix="tallyhouse-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint, for reuse by multiple downstream plans."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    Use this instead of `materialize` in loops. A checkpoint inherits its plan's size estimate, which
    compounds with every iteration, whereas a table gets fresh statistics and supports column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def union_materialized(tables: list[DataFrame]) -> DataFrame:
    """Union several `as_table` results in a single scan to keep the query plan small."""
    files = [path for table in tables for path in table.inputFiles()]
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*files)
