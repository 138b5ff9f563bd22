"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from tallyhouse.plans.scratch import as_table

BROADCAST_ROWS_SETTING = "spark.tallyhouse.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_RANGE = 1 << 40


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name()
    with_struct_df = df.withColumn(temp_col, struct)
    fields = with_struct_df.schema[temp_col].dataType.fieldNames()
    return with_struct_df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def apply_preserving_schema(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to filter rows and update `text`, leaving all other columns unchanged.

    Only `doc_id`, `source` and `text` are exposed to the transform, so its output columns cannot
    overwrite the others.
    """
    row_col = unique_column_name()
    input_cols = [name for name in ("doc_id", "source", "text") if name in docs.columns]
    # Blank `text` in the struct: it is passed as its own column, and a copy would double every shuffle.
    result_df = transform(
        docs.select(
            *input_cols, F.struct("*").withField("text", lit("")).alias(row_col)
        )
    )
    return result_df.select(
        col(row_col).withField("text", col("text")).alias("row")
    ).select("row.*")


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table on shared storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(df: DataFrame, entry_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table of small entries, if within the row limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return (
        broadcast(df)
        if (df.count() if entry_count is None else entry_count) <= limit
        else df
    )


def sample_per_class(
    df: DataFrame, label_col: str, key_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Return a stratified sample of at most `max_rows` rows, with an equal quota for each class.

    Rows are deduplicated by key within each class and selected by a hash of the key, returned as
    `draw`, so the sample is independent of row order and partitioning. Classes are downsampled
    before the shuffle, so no task has to hold an entire large class.
    """
    class_counts = (
        df.groupBy(label_col)
        .agg(count("*").alias("class_rows"))
        .limit(max_rows + 1)
        .toArrow()
    )
    if len(class_counts) > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows cannot hold every value of {label_col}."
        )
    class_quota = max_rows // max(len(class_counts), 1)
    downsampled_df = (
        df.join(broadcast(df.sparkSession.createDataFrame(class_counts)), label_col)
        .withColumn("draw", pmod(xxhash64(*key_cols), lit(_HASH_RANGE)) / _HASH_RANGE)
        .filter(col("draw") * col("class_rows") < class_quota)
        .dropDuplicates([label_col, *key_cols])
    )
    row_number = F.row_number().over(
        Window.partitionBy(label_col).orderBy("draw", *key_cols)
    )
    sample_df = downsampled_df.withColumn("place", row_number).filter(
        col("place") <= class_quota
    )
    return sample_df.select(*df.columns, "draw")
