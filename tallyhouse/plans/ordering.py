"""Skew-safe row numbers, running aggregates and as-of lookups over groups of any size.

A plain window sorts each group in one task. Here, a group that holds a significant fraction of the
table is split into consecutive slices, at boundaries taken from a bounded sample. Each slice is its
own window partition, and a small table of per-slice aggregates carries the count, sum or maximum
from one slice to the next. The sample affects only the partitioning, never the result. Full rows
are shuffled once; the other passes read only the key and sort columns.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lead,
    least,
    lit,
    nvl2,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.columns import let_bind

SortOrder = Sequence[Column | str]
AggregateFunction = Callable[[Column | str], Column]
AggregateSpec = tuple[AggregateFunction, Column | str]

MIN_SLICE_ROWS_SETTING = "spark.tallyhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_SLICE_COLUMN = "_slice"
_MICROSECOND_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Functions that merge two partial aggregates, where null means "no rows".
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: coalesce(a + b, a, b),
    F.max: greatest,
    F.min: least,
}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first.

    Create an instance with `of`, add columns with the `with_` methods and get the result with
    `rows`. All added columns share one shuffle.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: SortOrder
    is_cut: Column | None
    by_range: bool = False
    shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: SortOrder,
        sample_source: DataFrame | None = None,
        wide: bool = False,
    ) -> "OrderedGroups":
        """Group and order `df`, splitting large groups into slices.

        Args:
            df: The input. It is read more than once, so it should be cheap to compute.
            keys: The grouping columns. If empty, the whole table is one group.
            order: The sort keys. Rows that tie on all of them stay in one slice.
            sample_source: A cheaper DataFrame with similar key and sort values, to sample instead.
            wide: Whether rows are so large that even small groups are worth splitting.
        """
        group_hash = xxhash64(*keys) if keys else lit(0)
        sort_key = _sort_key(group_hash, order)
        configured_min_rows = df.sparkSession.conf.get(
            MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)
        )
        # Split a table without keys even if it is small, or it would run on a single core.
        min_rows = (
            int(configured_min_rows) if keys and not wide else _SAMPLES_PER_SLICE // 2
        )
        boundaries = _sample_boundaries(
            df if sample_source is None else sample_source, sort_key, min_rows
        )
        if boundaries is None:
            return cls.uncut(df, keys, order)
        is_cut = group_hash.isin(boundaries.groups)
        slice_id = when(is_cut, boundaries.count_up_to(sort_key)).otherwise(0)
        return cls(df.withColumn(_SLICE_COLUMN, slice_id), keys, order, is_cut)

    @classmethod
    def uncut(
        cls, df: DataFrame, keys: Sequence[str], order: SortOrder
    ) -> "OrderedGroups":
        """Group and order `df` without slicing, reading it once. Each group must fit in a task."""
        return cls(df, keys, order, None)

    def in_key_order(self) -> "OrderedGroups":
        """Use range partitioning, so that a later sort within partitions gives a global order."""
        if self.is_cut is None:
            return replace(self, frame=self.frame.repartitionByRange(*self.keys))
        return replace(self, by_range=True)

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.frame.drop(_SLICE_COLUMN)

    def with_position(self, name: str, size: str | None = None) -> "OrderedGroups":
        """Add a 1-based row number per group and, if `size` names a column, the group size."""
        window_columns = {
            name: row_number().over(self._window().orderBy(*self.order)).cast("bigint")
        }
        if size:
            window_columns[size] = F.count("*").over(self._window())
        if self.is_cut is None:
            return replace(self, frame=self.frame.withColumns(window_columns))
        count = col("count")
        carry_columns = {name: F.sum(count).over(self._earlier_slices())}
        if size:
            carry_columns[size] = F.sum(count).over(self._all_slices()) - count
        slice_stats = self._cut_slices().count()
        return self._carry(
            window_columns,
            slice_stats,
            carry_columns,
            dict.fromkeys(window_columns, F.sum),
        )

    def with_preceding(self, **aggregates: AggregateSpec) -> "OrderedGroups":
        """Add aggregates over the preceding rows of each group, or null if there are none.

        Each aggregate is a pair of `F.sum`, `F.max` or `F.min` and the column to apply it to.
        """
        preceding = (
            self._window()
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        window_columns = {
            name: agg_fn(value).over(preceding)
            for name, (agg_fn, value) in aggregates.items()
        }
        if self.is_cut is None:
            return replace(self, frame=self.frame.withColumns(window_columns))
        slice_stats = self._cut_slices().agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        agg_fns = {name: agg_fn for name, (agg_fn, _) in aggregates.items()}
        carry_columns = {
            name: agg_fn(name).over(self._earlier_slices())
            for name, agg_fn in agg_fns.items()
        }
        return self._carry(window_columns, slice_stats, carry_columns, agg_fns)

    def with_running(self, **aggregates: AggregateSpec) -> "OrderedGroups":
        """Add running aggregates, like `with_preceding` but including the current row."""
        preceding = self.with_preceding(**aggregates)
        running_columns = {
            name: _MERGE_FUNCTIONS[agg_fn](col(name), _to_column(value))
            for name, (agg_fn, value) in aggregates.items()
        }
        return replace(preceding, frame=preceding.frame.withColumns(running_columns))

    def with_sum_and_peak(
        self, value_col: str, sum_col: str, peak_col: str, is_eligible: Column
    ) -> DataFrame:
        """Add the running sum of `value_col` before each row, and the maximum that sum has reached.

        Both are carried across slices by one summary row per slice, computed from the same shuffle.

        Args:
            value_col: The column to sum.
            sum_col: The output column for the sum, which is null before the first value.
            peak_col: The output column for the maximum running sum after any preceding row.
            is_eligible: Whether the running sum after a row counts towards the peak. It may
                reference `sum_col`, and must be true wherever that column is not null.
        """
        ordered_window = self._window().orderBy(*self.order)
        preceding = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        running_sum = coalesce(sum_col, lit(0)) + col(value_col)
        partitioned = (
            self.frame
            if self.is_cut is None
            else self.frame.repartition(*self.keys, _SLICE_COLUMN)
        )
        windowed = partitioned.withColumn(sum_col, F.sum(value_col).over(preceding))
        peak_columns = {peak_col: F.max(when(is_eligible, running_sum)).over(preceding)}
        if self.is_cut is None:
            return windowed.withColumns(peak_columns)
        is_slice_end = lead(lit(False), default=True).over(ordered_window)
        windowed = windowed.withColumns(
            peak_columns
            | {"_high": F.max(running_sum).over(preceding), "_ends": is_slice_end}
        )

        # If earlier slices have values, every sum in this slice is eligible, offset by their total.
        slice_peak = nvl2("_before", col("_before") + col("_high"), peak_col)
        carry = (
            # A single predicate is not pushed below the shuffle, so Spark can reuse the exchange.
            windowed.filter(least("_ends", self.is_cut))
            .select(
                *self.keys,
                _SLICE_COLUMN,
                coalesce(running_sum, sum_col).alias(sum_col),
                greatest(peak_col, when(is_eligible, running_sum)).alias(peak_col),
                greatest("_high", running_sum).alias("_high"),
            )
            .withColumn("_before", F.sum(sum_col).over(self._earlier_slices()))
            .withColumn("_record", F.max(slice_peak).over(self._earlier_slices()))
            .select(
                struct(*self.keys, _SLICE_COLUMN).alias("_slice_key"),
                "_before",
                "_record",
            )
        )
        join_condition = struct(*self.keys, _SLICE_COLUMN) == col("_slice_key")
        merged_columns = {
            sum_col: _MERGE_FUNCTIONS[F.sum](col(sum_col), col("_before")),
            peak_col: greatest("_record", slice_peak),
        }
        joined = windowed.join(broadcast(carry), join_condition, "left").withColumns(
            merged_columns
        )
        return joined.select(*self.rows().columns, sum_col, peak_col)

    def _window(self) -> WindowSpec:
        if self.is_cut is None:
            return Window.partitionBy(*self.keys)
        return Window.partitionBy(*self.keys, _SLICE_COLUMN)

    def _all_slices(self) -> WindowSpec:
        # The last key is always true. It suppresses Spark's unpartitioned-window warning when there
        # are no keys, which is safe because this window has only one row per slice.
        return Window.partitionBy(*self.keys, col(_SLICE_COLUMN) >= 0)

    def _earlier_slices(self) -> WindowSpec:
        return (
            self._all_slices()
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _cut_slices(self) -> GroupedData:
        return self.frame.filter(self.is_cut).groupBy(*self.keys, _SLICE_COLUMN)

    def _carry(
        self,
        window_columns: dict[str, Column],
        slice_stats: DataFrame,
        carry_columns: dict[str, Column],
        agg_fns: dict[str, AggregateFunction],
    ) -> "OrderedGroups":
        """Merge each slice's window results with partial aggregates of the group's other slices."""
        slice_key = struct(*self.keys, _SLICE_COLUMN)
        carry = slice_stats.select(
            slice_key.alias("_slice_key"),
            struct(*(value.alias(name) for name, value in carry_columns.items())).alias(
                "_carry"
            ),
        )
        # Repartition explicitly, or Spark would reuse an existing partitioning on the keys alone.
        repartition = (
            self.frame.repartitionByRange if self.by_range else self.frame.repartition
        )
        partitioned = (
            self.frame if self.shuffled else repartition(*self.keys, _SLICE_COLUMN)
        )
        # Each boundary adds at most two slices, so `carry` has about 2 * MAX_SLICES rows at most.
        joined = partitioned.withColumns(window_columns).join(
            broadcast(carry), slice_key == col("_slice_key"), "left"
        )
        merged_columns = {
            name: _MERGE_FUNCTIONS[agg_fn](col(name), col("_carry")[name])
            for name, agg_fn in agg_fns.items()
        }
        frame = joined.withColumns(merged_columns).drop("_slice_key", "_carry")
        return replace(self, frame=frame, shuffled=True)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _sort_key(group_hash: Column, order: SortOrder) -> Column:
    sort_columns = [
        _to_column(column).alias(f"by_{i}") for i, column in enumerate(order)
    ]
    return struct(group_hash.alias("group"), *sort_columns)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sorted slice boundaries as an array literal, their count, and the hashes of split groups."""

    points: Column
    count: int
    groups: list[int]

    def count_up_to(self, sort_key: Column) -> Column:
        """Count the boundaries at or before `sort_key` using binary search."""
        strides = lit([2**power for power in reversed(range(self.count.bit_length()))])

        def binary_search(target: Column) -> Column:
            def advance(offset: Column, stride: Column) -> Column:
                can_advance = get(self.points, offset + stride - 1) <= target
                return when(can_advance, offset + stride).otherwise(offset)

            return aggregate(strides, lit(0), advance)

        return let_bind(sort_key, binary_search)


def _sample_boundaries(
    df: DataFrame, sort_key: Column, min_rows: int
) -> _SliceBoundaries | None:
    """Sample evenly spaced boundaries in groups larger than a slice; None if there are none."""
    partition_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = df.select(sort_key.alias("point"))
    row_count = sort_keys.count()
    slice_count = min(
        _SLICES_PER_PARTITION * partition_count, MAX_SLICES, row_count // min_rows
    )
    if slice_count < 2:
        return None
    stride = _SAMPLES_PER_SLICE
    is_boundary = f"i % {stride} = 0 AND get(sorted, i - {stride}).group = point.group"
    boundaries_json, boundary_count, group_hashes = (
        sort_keys.sample(min(stride * slice_count / row_count, 1.0), seed=0)
        .agg(sort_array(collect_list("point")).alias("sorted"))
        .selectExpr(f"filter(sorted, (point, i) -> {is_boundary}) AS cuts")
        .select(
            to_json("cuts", _MICROSECOND_JSON_OPTIONS),
            F.size("cuts"),
            array_distinct("cuts.group"),
        )
        .first()
    )
    boundaries = from_json(
        lit(boundaries_json),
        ArrayType(sort_keys.schema["point"].dataType),
        _MICROSECOND_JSON_OPTIONS,
    )
    return (
        _SliceBoundaries(boundaries, boundary_count, group_hashes)
        if boundary_count
        else None
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order`."""
    return OrderedGroups.of(df, keys, order).with_position(name).rows()


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum ID in `df`, or 0 if there is none."""
    return df.agg(F.max(id_column)).first()[0] or 0


def assign_ids(
    df: DataFrame, start_after: DataFrame | int, id_column: str, order: SortOrder
) -> DataFrame:
    """Assign consecutive IDs in `order`, starting after a given ID or a table's maximum ID."""
    max_id = (
        start_after
        if isinstance(start_after, int)
        else get_max_id(start_after, id_column)
    )
    return with_row_number(df, [], order, id_column).withColumn(
        id_column, col(id_column) + max_id
    )


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: Column | str,
    probe_id: str,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """For each probe row, aggregate the events in its group at or before its time.

    Probes and events are unioned and sorted rather than joined, so the cost does not depend on how
    many events precede a probe. To get the latest event, take the maximum of a struct whose first
    field is the time. As in a window, null keys match each other.

    Args:
        probes: The rows to return.
        events: Rows with the keys, the time and the value columns, which must not be in `probes`.
        keys: The grouping columns.
        time_col: The time column or expression, valid for both inputs.
        probe_id: A tiebreaker column, so that probes with equal times can be split across slices.
        aggregates: See `OrderedGroups.with_preceding`.
    """
    unioned = probes.withColumn("_probe", lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    aggregated = OrderedGroups.of(
        unioned, keys, [time_col, "_probe", probe_id]
    ).with_preceding(**aggregates)
    return aggregated.rows().filter("_probe").select(*probes.columns, *aggregates)
