"""Deduplication of requests from a log with at-least-once delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.sources.schemas import State


def exclude_logged_rows(
    df: DataFrame, state: State, log_table: str, id_column: str
) -> DataFrame:
    """Drop rows whose monotonically increasing id is already in `log_table`, if that table exists."""
    if log_table not in state:
        return df
    recent_log = state[log_table].filter(
        col(id_column) >= df.agg(F.min(id_column)).scalar()
    )
    return df.join(recent_log, id_column, "left_anti")


def deduplicate_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per request of the given kinds. Rows with the same `seq` are exact duplicates."""
    row_number = F.row_number().over(Window.partitionBy("seq").orderBy("seq"))
    numbered = requests.filter(col("kind").isin(*kinds)).withColumn("_copy", row_number)
    return numbered.filter("_copy = 1").drop("_copy")
