"""Line deduplication based on per-site document frequency.

A line is boilerplate on a site if the fraction of that site's pages containing it exceeds a
threshold. The same line is kept on sites where it is rare, so footers are removed but quotations
are preserved.

Lines are stripped of surrounding whitespace and compared by 64-bit hash within each site. A line
counts once per page, and duplicate rows count as separate pages. Blank lines are never
boilerplate. Pages with a null host are grouped as one site, and pages without text count towards
their site's total.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import evaluate_once, let_bind
from tallyhouse.llm.support.frames import (
    broadcast_if_small,
    unique_column_name,
    stored,
    expand_struct,
)
from tallyhouse.llm.support.web import strip_whitespace
from tallyhouse.plans.skew import skew_safe_join

BOILERPLATE_RATIO = 0.02


def find_boilerplate(
    pages: DataFrame,
    *,
    host: str = "host",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int | None = None,
    copies_once: bool = False,
    cluster: str | None = None,
) -> DataFrame:
    """Return boilerplate lines per site: `host`, `line_hash`, `n_pages`, `host_pages` and `share`.

    Only hashes are shuffled, and counts are partially aggregated map-side.

    Args:
        pages: DataFrame with a `text` column and the column named by `host`.
        host: Name of the column that identifies the site.
        ratio: Fraction of a site's pages that a line must exceed to be boilerplate.
        min_pages: Minimum number of pages a line must appear on. By default it must appear on two
            pages with different line sets, so lines unique to a page and its duplicates are kept.
        copies_once: Whether pages on a site with the same set of lines count as one page, for
            both `ratio` and an explicit `min_pages`.
        cluster: Name of a near-duplicate cluster ID column. A site's pages in the same cluster
            count as one page with the union of their lines, so near-duplicates alone never cause
            their shared content to be flagged as boilerplate.
    """
    site = struct(col(host).alias("host")).alias("site")
    hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    hashes = sort_array(array_compact(hashes)).alias("hashes")
    if cluster is None:
        hashed_df = pages.select(site, hashes)
        hashed_df = stored(hashed_df.distinct()) if copies_once else hashed_df
        hashed_df = hashed_df.withColumn("line_set", xxhash64("hashes"))
    else:
        hashed_df = stored(
            pages.select(site, hashes, xxhash64(cluster).alias("line_set"))
        )
    lines_df = hashed_df.select(
        "site", "line_set", explode_outer("hashes").alias("line_hash")
    )
    if cluster is not None:
        lines_df = lines_df.distinct()
        hashed_df = hashed_df.select("site", "line_set").distinct()
    repeated_lines_df = (
        lines_df.filter("line_hash IS NOT NULL")
        .groupBy("site", "line_hash")
        .agg(
            count("*").alias("n_pages"),
            expr("min(line_set) < max(line_set) AS pages_differ"),
        )
        .filter(
            col("pages_differ") if min_pages is None else col("n_pages") >= min_pages
        )
    )
    site_totals_df = hashed_df.groupBy("site").agg(count("*").alias("host_pages"))
    return (
        skew_safe_join(repeated_lines_df, site_totals_df, ["site"], "inner")
        .selectExpr(
            "site.host",
            "line_hash",
            "n_pages",
            "host_pages",
            "n_pages / host_pages share",
        )
        .filter(col("share") > ratio)
    )


def drop_boilerplate(
    pages: DataFrame,
    *,
    host: str = "host",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int | None = None,
    copies_once: bool = False,
    cluster: str | None = None,
) -> DataFrame:
    """Remove the lines flagged by `find_boilerplate` from `text`, preserving line order.

    Regardless of its page count, a site has fewer boilerplate lines than its average lines per page
    divided by `ratio`, so the hashes are collected into one sorted array per site. This lookup
    table is broadcast if it is small. Otherwise the join lets adaptive query execution split the
    skewed partitions of large sites.

    Returns:
        `pages` with the cleaned `text`, `n_lines` (before removal) and `n_dropped`. A null text
        stays null and has zero lines. A page containing only boilerplate is kept with empty text.
    """
    site_col = unique_column_name()
    hashes_col = unique_column_name()
    boilerplate_df = find_boilerplate(
        pages,
        host=host,
        ratio=ratio,
        min_pages=min_pages,
        copies_once=copies_once,
        cluster=cluster,
    )
    by_site = boilerplate_df.groupBy(col("host").alias(site_col))
    lookup_df = stored(
        by_site.agg(sort_array(collect_list("line_hash")).alias(hashes_col))
    )
    n_hashes = lookup_df.agg(F.sum(size(hashes_col))).first()[0] or 0
    joined_df = pages.join(
        broadcast_if_small(lookup_df, n_hashes),
        col(host).eqNullSafe(col(site_col)),
        "left",
    )

    def filter_lines(lines: Column) -> Column:
        clean_lines = F.filter(
            lines,
            lambda line: ~_sorted_array_contains(_line_hash(line), col(hashes_col)),
        )
        return let_bind(
            clean_lines, lambda clean_lines: _build_summary(lines, clean_lines)
        )

    result_struct = evaluate_once(let_bind(split("text", "\n"), filter_lines))
    return expand_struct(joined_df, result_struct).drop(site_col, hashes_col)


def _line_hash(line: Column) -> Column:
    return let_bind(
        strip_whitespace(line),
        lambda stripped: when(stripped != "", xxhash64(stripped)),
    )


def _build_summary(lines: Column, clean_lines: Column) -> Column:
    n_before, n_after = (
        coalesce(array_size(arr), lit(0)) for arr in (lines, clean_lines)
    )
    return struct(
        array_join(clean_lines, "\n").alias("text"),
        n_before.cast("bigint").alias("n_lines"),
        (n_before - n_after).cast("bigint").alias("n_dropped"),
    )


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check whether a sorted array contains `value` by binary search; false if either is null."""

    def binary_search(target: Column) -> Column:
        def advance_index(index: Column, exponent: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), exponent)
            return when(
                get(sorted_array, next_index - 1) < target, next_index
            ).otherwise(index)

        exponents = sequence(floor(log2(array_size(sorted_array))).cast("int"), lit(0))
        return get(sorted_array, aggregate(exponents, lit(0), advance_index)) == target

    return coalesce(let_bind(value, binary_search), lit(False))
