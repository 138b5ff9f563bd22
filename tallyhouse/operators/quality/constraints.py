"""Schema constraints as column expressions over parsed dump lines from any source table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, forall, isnotnull, transform

from tallyhouse.functions.columns import nested_literal, first_matching_code
from tallyhouse.sources.dump import declared_fields
from tallyhouse.sources.dump_schema import TABLES

TABLES_WITH_ENUMS = [
    name for name, table in TABLES.items() if any(f.allowed for f in table.fields)
]
TABLES_WITH_ROW_RULES = ["rounds", "trades", "building_types"]


def value_of(column: Column | str) -> Column:
    """Return the line's value for the named column as a canonical string."""
    return col("row")[column]


def not_null_violations() -> Column:
    """Return the required fields whose value is null."""
    return F.filter(
        declared_fields(), lambda c: c["required"] & value_of(c["name"]).isNull()
    )


def enum_violations() -> Column:
    """Return the fields whose value is not one of their allowed values. Nulls are not violations."""
    return F.filter(
        declared_fields(), lambda c: ~array_contains(c["allowed"], value_of(c["name"]))
    )


def row_rule_violation() -> Column:
    """Return the name of the cross-column rule that the line violates, or null if there is none."""
    source = col("source")
    is_factory = value_of("category") == "fabrica"
    return first_matching_code(
        ROUND_ENDS_EARLY=(source == "rounds")
        & (value_of("ended_at") < value_of("started_at")),
        SAME_PARTIES=(source == "trades")
        & (value_of("origin_id") == value_of("destination_id")),
        FACTORY_LIMIT=(source == "building_types")
        & (is_factory == value_of("max_units").isNull()),
    )


def own_keys() -> Column:
    """Return the line's primary and unique keys as an array of (`key_kind`, `key`) structs."""
    keys_by_source = {
        source: [
            {"key_kind": kind, "key": columns}
            for kind, columns in (
                ("primary", table.primary_key),
                ("unique", table.unique_key),
            )
            if columns
        ]
        for source, table in TABLES.items()
    }
    return _key_values(keys_by_source, "key_kind string")


def foreign_keys() -> Column:
    """Return the line's foreign keys as an array of (`column_name`, `parent_source`, `key`) structs."""
    keys_by_source = {
        source: [
            {
                "column_name": column,
                "parent_source": parent,
                "key": table.foreign_key(column),
            }
            for column, parent in table.parents.items()
        ]
        for source, table in TABLES.items()
    }
    return _key_values(keys_by_source, "column_name string, parent_source string")


def _key_values(keys_by_source: dict[str, list[dict]], metadata_ddl: str) -> Column:
    """Resolve the source's key columns to the line's values, dropping keys that contain a null."""
    key_map = nested_literal(
        keys_by_source, f"map<string, array<struct<{metadata_ddl}, key array<string>>>>"
    )
    resolved_keys = transform(
        key_map[col("source")],
        lambda key: key.withField("key", transform(key["key"], value_of)),
    )
    return F.filter(resolved_keys, lambda key: forall(key["key"], isnotnull))
