"""Queries that load exports and validate constraints on dumps and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallyhouse.jobs import loads as jobs
from tallyhouse.operators.chat.ingest import summarize_chats
from tallyhouse.operators.economy import archive
from tallyhouse.operators.quality import checks, constraints, deletion, stored
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.queries import AS_OF
from tallyhouse.sources.dump import parse_readable_lines, typed_columns
from tallyhouse.sources.dump_schema import TABLES
from tallyhouse.sources.exports import read_export
from tallyhouse.sources.snapshots import Snapshot

_OBSOLETE_ROW_FILTERS = {
    "users": "registered_at < TIMESTAMP '2025-04-01 00:00:00Z'",
    "games": "created_at < TIMESTAMP '2025-04-01 00:00:00Z'",
    "rounds": "ended_at < TIMESTAMP '2025-06-01 00:00:00Z'",
    "trades": "traded_at < TIMESTAMP '2025-06-01 00:00:00Z'",
    "countries": "status = 'ELIMINADO'",
    "catalog": "base_output = 0",
}


def load_economy_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dump into the 19 economy tables and return the outcome of each line."""
    output_path = new_scratch_path(spark, "load_economy_dump")
    return jobs.load_economy_dump(spark, folder, output_path, AS_OF)["outcomes"]


def restore_archived_games(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the live tables from the dump and return control totals per table and game."""
    output_path = new_scratch_path(spark, "restore_archived_games")
    restored_tables = jobs.restore_archived_games(spark, folder, output_path, AS_OF)
    return archive.compute_control_totals(archive.flatten_tables(restored_tables))


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete obsolete rows and return each loaded line's `verdict` and `removed` flag."""
    output_path = new_scratch_path(spark, "cascade_delete")
    tables_path = f"{output_path}/loaded"
    keys_path = f"{output_path}/obsolete"
    loaded_tables = jobs.load_economy_dump(spark, folder, tables_path, AS_OF)
    for table, condition in _OBSOLETE_ROW_FILTERS.items():
        obsolete_keys = (
            loaded_tables[table].filter(condition).select(*TABLES[table].primary_key)
        )
        obsolete_keys.write.parquet(f"{keys_path}/{table}.parquet")
    delete_result = jobs.delete_roots(
        spark, tables_path, keys_path, f"{output_path}/left"
    )

    row_key_exprs = (
        when(
            col("source") == table,
            deletion.row_key(table, struct(*typed_columns(table))),
        )
        for table in TABLES
    )
    return (
        _read_dump(spark, folder)
        .select("line_id", "source", coalesce(*row_key_exprs).alias("key"))
        .join(loaded_tables["quarantine"], "line_id", "left_anti")
        .join(delete_result["verdicts"], ["source", "key"], "left")
        .join(
            delete_result["removed"].withColumn("removed", lit(True)),
            ["source", "key"],
            "left",
        )
        .select(
            "line_id", "source", "verdict", "reach_count", "blocker_count", "removed"
        )
        .fillna({"removed": False})
    )


def load_ledger_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger export as a typed table."""
    output_path = new_scratch_path(spark, "load_ledger_export")
    return jobs.load_ledger_export(spark, folder, output_path, AS_OF)["ledger"]


def ingest_message_export(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the message export and return each line's summary fields and whether it was stored."""
    output_path = new_scratch_path(spark, "ingest_message_export")
    return jobs.ingest_message_export(spark, folder, output_path)["outcomes"]


def ingest_chat_export(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the chat export and summarize the latest document for each chat."""
    output_path = new_scratch_path(spark, "ingest_chat_export")
    return summarize_chats(jobs.ingest_chat_export(spark, folder, output_path)["chats"])


def merge_message_export(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the message export and return whether each message was inserted, replaced or kept."""
    output_path = new_scratch_path(spark, "merge_message_export")
    return jobs.merge_message_export(spark, folder, folder, output_path)["outcomes"]


def _read_dump(
    spark: SparkSession, folder: str, sources: list[str] | None = None
) -> DataFrame:
    """Return the dump's parseable lines. If `sources` is given, other lines are skipped before parsing."""
    return parse_readable_lines(read_export(spark, folder), AS_OF, sources)


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the omitted dump values that are filled by a column default."""
    return checks.apply_defaults(_read_dump(spark, folder), AS_OF)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find NOT NULL constraint violations in the dump."""
    return checks.check_not_null(_read_dump(spark, folder))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find dump values that exceed the bounds of their column type."""
    return checks.check_type_bounds(_read_dump(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate key values in the dump."""
    return checks.check_unique_keys(_read_dump(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in the dump that have no matching parent row."""
    return checks.check_foreign_keys(_read_dump(spark, folder))


def check_enums(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid enum values in the dump."""
    return checks.check_enums(_read_dump(spark, folder, constraints.TABLES_WITH_ENUMS))


def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find dump lines that violate a cross-column constraint."""
    return checks.check_row_rules(
        _read_dump(spark, folder, constraints.TABLES_WITH_ROW_RULES)
    )


def check_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in the live tables."""
    return stored.check_stored_keys(Snapshot.open(spark, folder))
