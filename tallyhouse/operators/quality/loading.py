"""Load a raw dump into typed tables and quarantine the rejected lines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import first_matching_code
from tallyhouse.operators.quality import constraints
from tallyhouse.operators.quality.checks import find_unmatched_foreign_keys, with_keys
from tallyhouse.plans.scratch import as_table, materialize
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.sources.documents import DOCUMENT_SOURCES
from tallyhouse.sources.dump import parse_lines, typed_columns
from tallyhouse.sources.dump_schema import TABLES
from tallyhouse.sources.schemas import BALANCE_KEY
from tallyhouse.sources.snapshots import Changes

_QUARANTINE_COLUMNS = ["line_id", "source", "body", "outcome"]


def load_economy_dump(lines: DataFrame, as_of: datetime) -> Changes:
    """Load the 19 tables, enforcing not-null, enum, row rule and key constraints.

    For duplicate keys the first line is kept. A line whose parent is rejected is also rejected.
    Length limits are not enforced. The `outcomes` report gives the result for each line, and the
    `quarantine` report holds the rejected lines.
    """
    error_code = first_matching_code(
        UNKNOWN_SOURCE=~col("source").isin(*TABLES),
        UNREADABLE=~col("readable"),
        NULL_VALUE=array_size(constraints.not_null_violations()) > 0,
        BAD_ENUM=array_size(constraints.enum_violations()) > 0,
        ROW_RULE=constraints.row_rule_violation().isNotNull(),
    )
    # Parse once and partition by table: key checks read only keys, and each table only its partition.
    parsed_lines = as_table(
        with_keys(
            parse_lines(lines.filter(~col("source").isin(DOCUMENT_SOURCES)), as_of)
        )
        .withColumn("fault", error_code)
        .withColumn("table", when(isnull("fault"), col("source")))
        .select(*lines.columns, "row", "own_keys", "foreign_keys", "fault", "table"),
        partition_by="table",
    )
    key_violations = _find_key_violations(parsed_lines.filter(isnotnull("table")))
    outcomes = parsed_lines.join(
        key_violations.drop("source"), "line_id", "left"
    ).withColumn("outcome", coalesce("fault", "breach", lit("LOADED")))

    def get_valid_rows(name: str) -> DataFrame:
        rejected_df = key_violations.filter(col("source") == name)
        valid_df = parsed_lines.filter(col("table") == name).join(
            rejected_df, "line_id", "left_anti"
        )
        return valid_df.select(typed_columns(name))

    return Changes(
        replace={name: get_valid_rows(name) for name in TABLES},
        reports={
            "outcomes": outcomes.select("line_id", "source", "outcome"),
            "quarantine": outcomes.filter("outcome != 'LOADED'").select(
                _QUARANTINE_COLUMNS
            ),
        },
    )


def _find_key_violations(lines: DataFrame) -> DataFrame:
    """Return lines that duplicate an earlier key or have no loaded parent, with the code in `breach`."""
    key_columns = ["source", "key_kind", "key"]
    keys = lines.select("line_id", "source", inline("own_keys"))
    key_counts = keys.groupBy(*key_columns).agg(
        F.min("line_id").alias("first"), count("*").alias("lines")
    )
    duplicates = skew_safe_join(
        keys, key_counts.filter("lines > 1"), key_columns, "inner"
    ).filter("line_id > first")
    violations = _label_violations(duplicates, "DUPLICATE_KEY")

    # Validate parents before children, checking all tables at the same depth in the same join.
    for depth in sorted({table.depth for table in TABLES.values()} - {0}):
        child_tables = {
            name: table for name, table in TABLES.items() if table.depth == depth
        }
        parent_tables = {
            parent
            for table in child_tables.values()
            for parent in table.parents.values()
        }
        children = lines.filter(col("table").isin(*child_tables))
        parents = lines.filter(col("table").isin(*parent_tables)).join(
            violations, "line_id", "left_anti"
        )
        orphans = find_unmatched_foreign_keys(children, parents).join(
            violations, "line_id", "left_anti"
        )
        violations = violations.union(_label_violations(orphans, "ORPHAN"))
    return violations


def _label_violations(lines: DataFrame, violation_code: str) -> DataFrame:
    return as_table(
        lines.select(
            "line_id", "source", lit(violation_code).alias("breach")
        ).distinct()
    )


def load_ledger_export(lines: DataFrame, as_of: datetime) -> Changes:
    """Load the parseable ledger lines without enforcing key or not-null constraints.

    `bad_flag` marks entries whose suspended or reduced flag was neither S nor N. The `quarantine`
    report holds the lines that could not be parsed.
    """
    has_bad_flag = array_size(constraints.enum_violations()) > 0
    parsed_lines = materialize(
        parse_lines(lines.filter("source = 'ledger'"), as_of).select(
            "line_id",
            "source",
            when(~col("readable"), col("body")).alias("body"),
            first_matching_code(UNREADABLE=~col("readable")).alias("outcome"),
            struct(*typed_columns("ledger"), has_bad_flag.alias("bad_flag")).alias(
                "entry"
            ),
        )
    )
    entries = parsed_lines.filter(isnull("outcome")).select("line_id", "entry.*")
    ordered_columns = dict.fromkeys(
        ["line_id", "entry_id", *BALANCE_KEY, *entries.columns]
    )
    return Changes(
        replace={"ledger": entries.select(*ordered_columns)},
        reports={
            "quarantine": parsed_lines.filter(isnotnull("outcome")).select(
                _QUARANTINE_COLUMNS
            )
        },
    )
