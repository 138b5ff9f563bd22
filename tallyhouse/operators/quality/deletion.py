"""Cascading deletes that preserve referential integrity across the 19 loaded tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    to_json,
)

from tallyhouse.functions.columns import first_matching_code
from tallyhouse.plans.scratch import as_table
from tallyhouse.sources.dump_schema import CASCADES, TABLES
from tallyhouse.sources.schemas import State
from tallyhouse.sources.snapshots import Changes


def cascade_delete(state: State, table: str, keys: DataFrame) -> Changes:
    """Delete the rows of `table` that match `keys`, cascading to their descendants.

    Each matched row (a root) is deleted atomically with its descendants. The delete is refused if a
    row outside the cascade references the root or a descendant through a non-cascading foreign key.

    The `deletions` report lists each distinct key with its `outcome` (DELETED, REFUSED or NOT_FOUND),
    the blocking foreign keys (`blocked_by`), and the number of `deleted_rows` across all tables.
    """
    changes = delete_roots(state, {table: keys})
    requested_keys = keys.select(*TABLES[table].primary_key, row_key(table)).distinct()
    deletions = requested_keys.join(changes.reports["verdicts"], "key").selectExpr(
        *TABLES[table].primary_key,
        "verdict AS outcome",
        "blocked_by",
        "if(verdict = 'DELETED', reach_count, 0) AS deleted_rows",
    )
    return Changes(replace=changes.replace, reports={"deletions": deletions})


def delete_roots(state: State, keys: Mapping[str, DataFrame]) -> Changes:
    """Multi-table `cascade_delete`. Each root is evaluated independently, before any rows are deleted.

    The reports identify rows by table name (`source`) and `row_key`:

    - `verdicts`: each distinct root with its `verdict` (DELETED, REFUSED or NOT_FOUND), the number
      of rows in its cascade including itself (`reach_count`), the number of other rows referencing
      those (`blocker_count`), and the blocking foreign keys (`blocked_by`);
    - `refused`: the subset of `verdicts` that was refused;
    - `removed`: every deleted row.
    """
    if not keys or not set(keys) <= set(TABLES):
        raise ValueError(
            f"Keys must be given for some of {list(TABLES)}, not for {list(keys)}"
        )
    roots = {
        table: df.select(
            *TABLES[table].primary_key, _identity(table).alias("root")
        ).distinct()
        for table, df in keys.items()
    }
    candidates = _find_cascaded_rows(state, roots)

    cascade_dfs = [
        df.selectExpr("root", "NULL row", "string(NULL) via")
        for df in candidates.values()
    ]
    root_stats = (
        reduce(
            DataFrame.union, cascade_dfs + _find_blocking_references(state, candidates)
        )
        .groupBy("root")
        .agg(
            count_if(isnull("via")).alias("reached"),
            count_distinct("row").alias("blockers"),
            sort_array(collect_set("via")).alias("via"),
        )
    )
    failure_code = first_matching_code(
        NOT_FOUND=isnull("reached"), REFUSED=col("blockers") > 0
    )
    requested_roots = reduce(
        DataFrame.union, (df.select("root") for df in roots.values())
    )
    verdicts = as_table(
        requested_roots.join(root_stats, "root", "left").select(
            "root.*",
            coalesce(failure_code, lit("DELETED")).alias("verdict"),
            coalesce("reached", lit(0)).alias("reach_count"),
            coalesce("blockers", lit(0)).alias("blocker_count"),
            nullif(array_join("via", ","), lit("")).alias("blocked_by"),
        )
    )
    deleted_roots = verdicts.filter("verdict = 'DELETED'").selectExpr(
        "struct(source, key) AS root"
    )
    deleted_keys = {
        name: df.join(deleted_roots, "root", "left_semi")
        for name, df in candidates.items()
    }
    deleted_row_ids = (
        df.select(_identity(name).alias("row")) for name, df in deleted_keys.items()
    )

    def get_remaining_rows(name: str) -> DataFrame:
        remaining_df = state[name].join(
            deleted_keys[name], list(TABLES[name].primary_key), "left_anti"
        )
        return remaining_df.select(state[name].columns)

    return Changes(
        replace={name: get_remaining_rows(name) for name in candidates},
        reports={
            "verdicts": verdicts,
            "refused": verdicts.filter("verdict = 'REFUSED'"),
            "removed": reduce(DataFrame.union, deleted_row_ids)
            .select("row.*")
            .distinct(),
        },
    )


def row_key(table: str, row: Column | None = None) -> Column:
    """Serialize the primary key as JSON, from the table's columns or the fields of the `row` struct."""
    key_columns = (
        name if row is None else row[name].alias(name)
        for name in TABLES[table].primary_key
    )
    return to_json(struct(*key_columns)).alias("key")


def _identity(table: str) -> Column:
    return struct(lit(table).alias("source"), row_key(table))


def _find_cascaded_rows(
    state: State, roots: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return, per table, each deletion candidate's primary key with every `root` that cascades to it."""
    candidates = {}
    for name, schema in sorted(TABLES.items(), key=lambda item: item[1].depth):
        matched_dfs = [
            _find_referencing_rows(state, name, column, candidates)
            for column in CASCADES.get(name, ())
            if schema.parents[column] in candidates
        ]
        if name in roots:
            matched_dfs.append(
                roots[name].join(state[name], list(schema.primary_key), "left_semi")
            )
        if matched_dfs:
            candidates[name] = as_table(reduce(DataFrame.union, matched_dfs).distinct())
    return candidates


def _find_blocking_references(
    state: State, candidates: dict[str, DataFrame]
) -> list[DataFrame]:
    """Return, per non-cascading foreign key (`via`), each `row` that blocks the deletion of a `root`."""
    blockers = []
    for child, schema in TABLES.items():
        for column, parent in schema.parents.items():
            if parent in candidates and column not in CASCADES.get(child, ()):
                references = _find_referencing_rows(state, child, column, candidates)
                if child in candidates:
                    references = references.join(
                        candidates[child], references.columns, "left_anti"
                    )
                fk_name = lit(f"{child}.{column}").alias("via")
                blockers.append(
                    references.select("root", _identity(child).alias("row"), fk_name)
                )
    return blockers


def _find_referencing_rows(
    state: State, child: str, column: str, candidates: dict[str, DataFrame]
) -> DataFrame:
    """Return the primary key and `root` of `child` rows whose `column` references a deletion candidate."""
    schema = TABLES[child]
    parent = schema.parents[column]
    foreign_key = list(schema.foreign_key(column))
    parent_keys = (
        candidates[parent]
        .select(*TABLES[parent].primary_key, "root")
        .toDF(*foreign_key, "root")
    )
    return (
        state[child].join(parent_keys, foreign_key).select(*schema.primary_key, "root")
    )
