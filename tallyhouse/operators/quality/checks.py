"""Constraint violation reports for a dump.

Each check takes the output of `sources.dump.parse_readable_lines` and validates one type of
constraint across all 19 tables at once, regardless of any other violations on a line.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    ltrim,
    map_keys,
    octet_length,
    substring_index,
    when,
)

from tallyhouse.operators.quality import constraints
from tallyhouse.operators.quality.constraints import value_of
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.sources.dump import declared_fields, field_default

_PARENT_JOIN_KEY = ["parent_source", "key"]


def _explode_fields(
    lines: DataFrame, fields: Column, **extra_columns: Column
) -> DataFrame:
    """Return one row per line and element of `fields`, exposed to `extra_columns` as `field`."""
    return lines.withColumn("field", explode(fields)).select(
        "line_id",
        col("field.name").alias("column_name"),
        "source",
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def apply_defaults(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Report the defaults applied to omitted columns. Explicit null or empty values get no default."""
    provided_columns = map_keys("given")
    defaulted_fields = F.filter(
        declared_fields(),
        lambda c: c["default"].isNotNull()
        & ~array_contains(provided_columns, c["name"]),
    )
    return _explode_fields(
        lines, defaulted_fields, filled_value=field_default(col("field"), as_of)
    )


def check_not_null(lines: DataFrame) -> DataFrame:
    """Report nulls in required or primary key columns."""
    return _explode_fields(lines, constraints.not_null_violations())


def check_type_bounds(lines: DataFrame) -> DataFrame:
    """Report strings with too many bytes and numbers with too many digits before the decimal point."""

    def value_size(field: Column) -> Column:
        value = value_of(field["name"])
        integer_digits = ltrim(substring_index(value, ".", 1), lit("-0"))
        is_number = field["kind"].isin("integer", "decimal")
        return octet_length(when(is_number, integer_digits).otherwise(value)).cast(
            "bigint"
        )

    oversized_fields = F.filter(
        declared_fields(), lambda field: field["size"] < value_size(field)
    )
    field = col("field")
    return _explode_fields(
        lines,
        oversized_fields,
        allowed_size=field["size"],
        actual_size=value_size(field),
    )


def check_enums(lines: DataFrame) -> DataFrame:
    """Report values that are not in their column's enum. Matching is case- and whitespace-sensitive."""
    bad_value = value_of(col("field.name"))
    return _explode_fields(lines, constraints.enum_violations(), bad_value=bad_value)


def check_row_rules(lines: DataFrame) -> DataFrame:
    """Report rounds that end before they start, self-trades and invalid factory limits."""
    checked_lines = lines.select(
        "line_id", "source", constraints.row_rule_violation().alias("rule")
    )
    return checked_lines.filter(isnotnull("rule"))


def check_unique_keys(lines: DataFrame) -> DataFrame:
    """Report duplicate primary or unique key values."""
    return (
        lines.select("line_id", "source", inline(constraints.own_keys()))
        .groupBy("source", "key_kind", "key")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            count("*").alias("line_count"),
        )
        .filter("line_count > 1")
        .select("first_line_id", "key_kind", "source", "last_line_id", "line_count")
    )


def check_foreign_keys(lines: DataFrame) -> DataFrame:
    """Report foreign keys with no match in the parent table, regardless of line order in the dump."""
    keyed_lines = materialize(
        with_keys(lines).select("line_id", "source", "own_keys", "foreign_keys")
    )
    return find_unmatched_foreign_keys(keyed_lines, keyed_lines)


def with_keys(lines: DataFrame) -> DataFrame:
    """Add the `own_keys` and `foreign_keys` array columns."""
    return lines.withColumns(
        {"own_keys": constraints.own_keys(), "foreign_keys": constraints.foreign_keys()}
    )


def find_unmatched_foreign_keys(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the foreign keys in `children` that match no primary key in `parents`."""
    parent_keys = (
        parents.select(col("source").alias("parent_source"), inline("own_keys"))
        .filter("key_kind = 'primary'")
        .select(*_PARENT_JOIN_KEY)
        .distinct()
    )
    child_keys = children.select("line_id", "source", inline("foreign_keys"))
    # Many lines share a key, so deduplicate before the anti join and join back only the missing keys.
    missing_keys = (
        child_keys.select(*_PARENT_JOIN_KEY)
        .distinct()
        .join(parent_keys, _PARENT_JOIN_KEY, "left_anti")
    )
    unmatched = skew_safe_join(child_keys, missing_keys, _PARENT_JOIN_KEY, "left_semi")
    return unmatched.select("line_id", "column_name", "source", "parent_source")
