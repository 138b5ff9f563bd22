"""Jobs that load exports. See `sources.exports.read_export` for the supported directory layouts.

`sources` maps files to a source, or skips them, when it cannot be inferred from the file name.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.operators.chat import ingest
from tallyhouse.operators.economy.archive import build_nested_tables
from tallyhouse.operators.quality import deletion, loading
from tallyhouse.session import run_concurrently
from tallyhouse.sources.documents import get_latest_versions
from tallyhouse.sources.export_files import SourceOverrides
from tallyhouse.sources.exports import read_export
from tallyhouse.sources.files import list_names
from tallyhouse.sources.snapshots import Changes, Snapshot, publish_once


def load_economy_dump(
    spark: SparkSession,
    export: str,
    output: str,
    as_of: datetime,
    sources: SourceOverrides | None = None,
) -> Snapshot:
    """Load a dump into the 19 economy tables, enforce constraints and quarantine rejected lines."""
    return _run_load_job(
        spark, loading.load_economy_dump, export, output, sources, as_of=as_of
    )


def cascade_delete(
    spark: SparkSession, tables: str, table: str, keys: str, output: str
) -> Snapshot:
    """Cascade-delete rows from a loaded dump, unless references from other rows restrict it."""
    snapshot = Snapshot.open(spark, tables)
    run_params = {
        "job": "cascade_delete",
        "tables": tables,
        "table": table,
        "keys": keys,
    }

    def build_changes() -> Changes:
        return deletion.cascade_delete(snapshot, table, spark.read.parquet(keys))

    return publish_once(spark, output, run_params, build_changes, snapshot)


def delete_roots(spark: SparkSession, tables: str, keys: str, output: str) -> Snapshot:
    """Cascade-delete from every table that has a `<table>.parquet` in `keys`, in a single run."""
    snapshot = Snapshot.open(spark, tables)
    run_params = {"job": "delete_roots", "tables": tables, "keys": keys}

    def build_changes() -> Changes:
        keys_by_table = {
            name.removesuffix(".parquet"): spark.read.parquet(f"{keys}/{name}")
            for name in list_names(spark, keys)
            if not name.startswith(("_", "."))
        }
        return deletion.delete_roots(snapshot, keys_by_table)

    return publish_once(spark, output, run_params, build_changes, snapshot)


def restore_archived_games(
    spark: SparkSession,
    export: str,
    output: str,
    as_of: datetime,
    sources: SourceOverrides | None = None,
) -> Snapshot:
    """Restore a dump into a state directory that all other jobs can use as input.

    Tables, chats and messages are first staged in subdirectories, each with its own quarantine.
    """
    economy_snapshot, chat_snapshot, message_snapshot = run_concurrently(
        spark,
        [
            lambda: load_economy_dump(
                spark, export, f"{output}/1-tables", as_of, sources
            ),
            lambda: ingest_chat_export(spark, export, f"{output}/2-chats", sources),
            lambda: ingest_message_export(
                spark, export, f"{output}/3-messages", sources
            ),
        ],
    )

    def build_changes() -> Changes:
        messages_df = get_latest_versions(
            message_snapshot["messages"], "message_id"
        ).drop("line_id")
        return build_nested_tables(economy_snapshot, chat_snapshot["chats"]) | Changes(
            replace={"messages": messages_df}
        )

    return publish_once(spark, output, {"job": "restore_archived_games"}, build_changes)


def load_ledger_export(
    spark: SparkSession,
    export: str,
    output: str,
    as_of: datetime,
    sources: SourceOverrides | None = None,
) -> Snapshot:
    """Load a dump's ledger lines into a typed table and quarantine malformed lines."""
    return _run_load_job(
        spark, loading.load_ledger_export, export, output, sources, as_of=as_of
    )


def ingest_message_export(
    spark: SparkSession,
    export: str,
    output: str,
    sources: SourceOverrides | None = None,
) -> Snapshot:
    """Ingest exported messages as nested rows by chat and time; quarantine invalid records."""
    return _run_load_job(spark, ingest.ingest_message_export, export, output, sources)


def ingest_chat_export(
    spark: SparkSession,
    export: str,
    output: str,
    sources: SourceOverrides | None = None,
) -> Snapshot:
    """Ingest the latest exported document for each chat; quarantine invalid records."""
    return _run_load_job(spark, ingest.ingest_chat_export, export, output, sources)


def merge_message_export(
    spark: SparkSession,
    state: str,
    export: str,
    output: str,
    sources: SourceOverrides | None = None,
) -> Snapshot:
    """Upsert exported messages into the `messages` table, applying new likes and removals."""
    tables = Snapshot.open(spark, state)
    run_params = {
        "job": "merge_message_export",
        "state": state,
        "export": export,
        "sources": sources,
    }

    def build_changes() -> Changes:
        return ingest.merge_message_export(
            tables["messages"], read_export(spark, export, sources)
        )

    return publish_once(spark, output, run_params, build_changes, tables)


def _run_load_job(
    spark: SparkSession,
    operator: Callable[..., Changes],
    export: str,
    output: str,
    sources: SourceOverrides | None,
    **operator_kwargs,
) -> Snapshot:
    run_params = {
        "job": operator.__name__,
        "export": export,
        "sources": sources,
        **operator_kwargs,
    }
    return publish_once(
        spark,
        output,
        run_params,
        lambda: operator(read_export(spark, export, sources), **operator_kwargs),
    )
