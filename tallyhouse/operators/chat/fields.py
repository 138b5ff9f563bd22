"""Message-level column expressions and filters shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, col, isnotnull

from tallyhouse.functions.columns import size_or_zero


def is_public() -> Column:
    """Return whether the message is visible to the whole chat."""
    return col("visibility") == "publico"


def is_private() -> Column:
    """Return whether the message is visible only to its recipient."""
    return col("visibility") == "privado"


def is_proposal() -> Column:
    """Return whether the message is a trade proposal."""
    return col("content.kind") == "propuesta_comercio"


def like_count() -> Column:
    """Return the number of likes, including duplicates."""
    return size_or_zero("interactions.likes").alias("like_count")


def report_count() -> Column:
    """Return the number of reports, including duplicates. Reads only one nested field."""
    return size_or_zero("interactions.reports.ts").alias("report_count")


def first_report_at() -> Column:
    """Return the timestamp of the message's earliest report."""
    return array_min("interactions.reports.ts").alias("first_report_at")


def only(df: DataFrame, **filters: str | None) -> DataFrame:
    """Filter rows by column equality. A filter value of None matches any non-null value."""
    for name, value in filters.items():
        df = df.filter(isnotnull(name) if value is None else col(name) == value)
    return df
