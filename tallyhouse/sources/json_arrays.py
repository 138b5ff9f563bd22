"""Parallel reader for the elements of JSON array files of any size.

Spark's built-in reader assigns such a file to a single task, because a split cannot know whether it
starts inside a string or at what nesting depth. This module instead reads the file as
comma-delimited text, regardless of indentation. For each fragment it computes the quote count and
the net bracket depth change, both for a start outside a string and for a start inside one. Running
sums, first within each split and then across splits, identify the commas that separate elements.
The fragments between those commas are then concatenated.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from tallyhouse.plans.scratch import as_table

MAX_ELEMENT_BYTES = 1 << 25
"""Longer elements are chunked, so a missing quote cannot turn the rest of a file into one row."""

_SPLIT_KEY = ["file", "block"]
_POSITION_KEY = [*_SPLIT_KEY, "place"]


def with_file_position(df: DataFrame, body: Column) -> DataFrame:
    """Select `body` from a file scan with the position columns `file`, `block` and `place`."""
    metadata = df.metadataColumn("_metadata")
    return df.select(
        metadata["file_path"].alias("file"),
        metadata["file_block_start"].alias("block"),
        monotonically_increasing_id().alias("place"),
        body.alias("body"),
    )


def read_fragments(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the files as comma-delimited text fragments, with their file positions."""
    return with_file_position(spark.read.text(paths, lineSep=","), col("value"))


def outer_bracket_aggregates() -> list[Column]:
    """Return the `opens_array` and `closes_array` aggregates for a split; null if it is blank."""

    def boundary_matches(agg_func: Callable[[Column], Column], pattern: str) -> Column:
        # Pack the match flag into the lowest bit of the position so the aggregate needs no sort.
        packed = 2 * col("place") + col("body").rlike(pattern).cast("int")
        return agg_func(when(col("body").rlike(r"\S"), packed)) % 2 == 1

    return [
        boundary_matches(F.min, r"^\s*\[").alias("opens_array"),
        boundary_matches(F.max, r"\]\s*\z").alias("closes_array"),
    ]


def read_elements(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the raw text of each element of each file's array, with its file position.

    A file with no opening bracket is treated as an unbracketed list, so a single object yields one
    element. No validation is done here. In a malformed file, the elements before the corruption are
    intact, and all remaining text is also returned for the caller to reject.
    """
    fragments = _with_depths(read_fragments(spark, paths))
    body = col("body")
    body = when(col("before") == 0, regexp_replace(body, r"^\s*\[", "")).otherwise(body)
    body = when(col("after") == 0, regexp_replace(body, r"\]\s*\z", "")).otherwise(body)
    is_empty_file = col("before").eqNullSafe(0) & col("body").rlike(
        r"^\s*(\[\s*\]\s*)?\z"
    )
    parts = fragments.filter(~is_empty_file).select(
        *_POSITION_KEY,
        body.alias("body"),
        expr("(before <= 1) IS TRUE AS opens"),
        expr("(after <= 1) IS TRUE AS closes"),
    )
    chunks = as_table(
        _concat_runs(_assign_runs(_with_byte_length(parts), _SPLIT_KEY), _SPLIT_KEY)
    )

    # Only elements that span a split boundary still need merging; their text bypasses the window.
    incomplete = chunks.filter("NOT (opens AND closes)")
    runs = _assign_runs(
        incomplete.select(*_POSITION_KEY, "opens", "bytes"), ["file"]
    ).select(*_POSITION_KEY, "run")
    elements = chunks.filter("opens AND closes").union(
        _concat_runs(incomplete.join(runs, _POSITION_KEY), ["file"])
    )
    return elements.select(*_POSITION_KEY, btrim("body", lit(" \t\r\n")).alias("body"))


def _with_depths(fragments: DataFrame) -> DataFrame:
    """Add the nesting depth `before` and `after` each fragment, or null inside a string."""

    def count_chars(column: str, characters: str) -> Column:
        stripped = reduce(replace, map(lit, characters), col(column))
        return octet_length(column) - octet_length(stripped)

    fragment_stats = (
        fragments.withColumn(
            "marks", regexp_replace("body", r'(?s)\\.?|[^"\\\[\]{}]++', "")
        )
        .withColumn("bare", regexp_replace("marks", '"[^"]*+"?', ""))
        .withColumn("quotes", count_chars("marks", '"'))
        .withColumn("unquoted", count_chars("bare", "[{") - count_chars("bare", "]}"))
        .withColumn(
            "quoted",
            count_chars("marks", "[{") - count_chars("marks", "]}") - col("unquoted"),
        )
        .drop("marks", "bare")
        .withColumn(
            "flipped", _exclusive_running_sum("quotes", _SPLIT_KEY, "place") % 2 == 1
        )
    )
    # Compute each fragment's depth change for a split starting outside a string and inside one.
    fragment_stats = fragment_stats.withColumns(
        {
            "if_outside": expr("if(flipped, quoted, unquoted)"),
            "if_inside": expr("if(flipped, unquoted, quoted)"),
        }
    )
    depth_delta = expr("if(starts_inside, if_inside, if_outside)")
    lacks_bracket = ~first("opens_array", ignorenulls=True).over(
        _cumulative_window(["file"], "block")
    )
    splits = (
        fragment_stats.groupBy(*_SPLIT_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("quotes", "if_outside", "if_inside")
            ),
            *outer_bracket_aggregates(),
        )
        .withColumn(
            "starts_inside",
            _exclusive_running_sum("quotes", ["file"], "block") % 2 == 1,
        )
        .withColumn("base", when(lacks_bracket, 1).otherwise(0))
        .withColumn(
            "base", col("base") + _exclusive_running_sum(depth_delta, ["file"], "block")
        )
        .select(*_SPLIT_KEY, "starts_inside", "base")
    )
    starts_outside = col("starts_inside") == col("flipped")
    ends_outside = starts_outside == (col("quotes") % 2 == 0)
    return (
        fragment_stats.join(splits, _SPLIT_KEY)
        .withColumn(
            "depth",
            col("base") + _exclusive_running_sum(depth_delta, _SPLIT_KEY, "place"),
        )
        .select(
            *fragments.columns,
            when(starts_outside, col("depth")).alias("before"),
            when(ends_outside, col("depth") + depth_delta).alias("after"),
        )
    )


def _cumulative_window(scope: Sequence[str], *order: str) -> WindowSpec:
    return (
        Window.partitionBy(*scope)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _exclusive_running_sum(
    value: Column | str, scope: Sequence[str], order: str
) -> Column:
    value = col(value) if isinstance(value, str) else value
    return F.sum(value).over(_cumulative_window(scope, order)) - value


def _with_byte_length(parts: DataFrame) -> DataFrame:
    return parts.withColumn("bytes", octet_length("body").cast("bigint") + 1)


def _assign_runs(parts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Assign each part the `run` of the last part that `opens` an element, up to the size limit."""
    window = _cumulative_window(scope, *_POSITION_KEY[len(scope) :])
    return (
        parts.withColumn("offset", F.sum("bytes").over(window) - col("bytes"))
        .withColumn("start", F.max(expr("if(opens, offset, -1)")).over(window))
        .withColumn(
            "run", expr(f"struct(start, (offset - start) DIV {MAX_ELEMENT_BYTES})")
        )
    )


def _concat_runs(parts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Concatenate the parts of each run into a single row, in file order."""
    sorted_parts = sort_array(
        collect_list(struct("block", "place", "body", "opens", "closes"))
    )
    return _with_byte_length(
        parts.groupBy(*scope, "run")
        .agg(sorted_parts.alias("parts"))
        .selectExpr(
            "file",
            "parts[0].block AS block",
            "parts[0].place AS place",
            "array_join(parts.body, ',') AS body",
            "parts[0].opens AS opens",
            "element_at(parts, -1).closes AS closes",
        )
    )
