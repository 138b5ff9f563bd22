"""Parse dumped table rows using their declared schemas.

A dump mixes rows from all tables. To avoid one scan per table, each line looks up its table's
schema in a map literal and is parsed into a generic representation: a map from column name to
canonical string value. Equal values have the same canonical string, so keys compare by value.
"""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    forall,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    transform,
    when,
)

from tallyhouse.functions.columns import evaluate_once, nested_literal, let_bind
from tallyhouse.functions.json_text import parse_json_object, quote_decimals
from tallyhouse.functions.times import to_utc
from tallyhouse.sources.dump_schema import NOW, TABLES, Field

_CANONICAL_INTEGER_PATTERN = r"^(?:0|-?[1-9]\d{0,17})\z"
_PLAIN_NUMBER_PATTERN = r"^-?(?=(\.?\d){1,18}\z)\d+(\.\d+)?\z"
_PLAIN_TIME_PATTERN = r"^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"

# SQL templates that cast a canonical string to its stored type, keyed by column kind.
_CAST_TEMPLATES = {
    "text": "{}",
    "flag": "CASE {} WHEN 'S' THEN true WHEN 'N' THEN false END",
    "integer": "CAST({} AS bigint)",
    "decimal": "CAST({} AS decimal(20,2))",
    "time": "CAST({} || 'Z' AS timestamp)",
}


def declared_fields() -> Column:
    """Return the declared columns of the line's `source` as an array of `Field`-like structs."""
    fields_by_source = {
        source: [
            asdict(column)
            | {"required": column.required or column.name in table.primary_key}
            for column in table.fields
        ]
        for source, table in TABLES.items()
    }
    data_type = """map<string, array<struct<
        name string, kind string, size bigint, required boolean, default string,
        allowed array<string>>>>"""
    return nested_literal(fields_by_source, data_type)[col("source")]


def field_default(field: Column, as_of: datetime) -> Column:
    """Return the field's default value as a string, resolving `NOW` to `as_of`."""
    now = to_utc(as_of).strftime("%Y-%m-%d %H:%M:%S")
    return when(field["default"] == NOW, now).otherwise(field["default"])


def parse_lines(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Parse each line using its source's declared schema, without dropping any rows.

    Adds three columns:
        given: The raw fields, or null if the body is not a single complete JSON object.
        row: The value of each declared column. Omitted columns take their default, empty strings
            become null and numbers are rounded to the scale of their type.
        readable: Whether the source is declared and all numbers and timestamps could be parsed.
    """
    json_fields = col("given")
    row = col("row")
    fields = declared_fields()

    def parse_field(field: Column) -> Column:
        def parse_value(text: Column) -> Column:
            is_omitted = ~array_contains(map_keys(json_fields), field["name"])
            canonical = when(text != "", _canonicalize(field["kind"], text))
            return canonical.when(is_omitted, field_default(field, as_of))

        return let_bind(json_fields[field["name"]], parse_value)

    all_parsed = forall(
        map_keys(map_filter(row, lambda _, canonical: canonical.isNull())),
        lambda name: coalesce(json_fields[name], lit("")) == "",
    )
    values = map_from_arrays(fields["name"], transform(fields, parse_field))
    return (
        lines.withColumn(
            "given", evaluate_once(parse_json_object(quote_decimals(col("body"))))
        )
        .withColumn("row", evaluate_once(values))
        .withColumn("readable", json_fields.isNotNull() & row.isNotNull() & all_parsed)
    )


def _canonicalize(kind: Column, text: Column) -> Column:
    """Return the canonical string for `text`, or null if it is not a valid value of `kind`."""

    def normalize(pattern: str, data_type: str) -> Column:
        return when(text.rlike(pattern), text.try_cast(data_type).cast("string"))

    canonical_integer = when(text.rlike(_CANONICAL_INTEGER_PATTERN), text)
    return (
        when(
            kind == "integer",
            canonical_integer.otherwise(
                normalize(_PLAIN_NUMBER_PATTERN, "decimal(19,0)")
            ),
        )
        .when(kind == "decimal", normalize(_PLAIN_NUMBER_PATTERN, "decimal(20,2)"))
        .when(kind == "time", normalize(_PLAIN_TIME_PATTERN, "timestamp_ntz"))
        .otherwise(text)
    )


def parse_readable_lines(
    lines: DataFrame, as_of: datetime, sources: list[str] | None = None
) -> DataFrame:
    """Parse the lines of the given table sources (default: all) and drop unreadable ones."""
    source_lines = lines.filter(col("source").isin(sources or list(TABLES)))
    return parse_lines(source_lines, as_of).filter("readable")


def typed_columns(source: str) -> list[Column]:
    """Return a table's declared columns from the parsed `row`, cast to their stored types."""
    return [_cast_field(field) for field in TABLES[source].fields]


def _cast_field(field: Field) -> Column:
    return expr(
        _CAST_TEMPLATES[field.kind].format(f"row['{field.name}']") + f" AS {field.name}"
    )


def load_table(lines: DataFrame, source: str, as_of: datetime) -> DataFrame:
    """Load the readable lines of one source as a typed table, without validating constraints."""
    return parse_readable_lines(lines, as_of, [source]).select(
        "line_id", *typed_columns(source)
    )
