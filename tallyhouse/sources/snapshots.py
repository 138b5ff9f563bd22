"""Snapshots: sets of Parquet tables that are published atomically.

A job writes its tables to a new subdirectory of its output directory, then commits them by creating
a small manifest that lists them. Readers use only the manifest, so they never see an incomplete
run, and a rerun that finds the manifest is a no-op. Nothing is ever overwritten or deleted.

Unchanged tables, and the existing rows of appended tables, are referenced at their current paths.
Posting a few entries therefore never copies the ledger, but the directories that a snapshot builds
on must be retained. The manifest also records each table's maximum id, so new rows can be assigned
ids without scanning existing ones.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.plans.ordering import get_max_id
from tallyhouse.session import apply_recommended_settings, run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.round_ranges import (
    RANGE_COLUMN,
    get_range_width,
    read_ranges,
    round_range,
)
from tallyhouse.sources.schemas import ARCHIVE_TABLE, ID_COLUMNS, ROUND_KEY, SCHEMAS

MANIFEST_FILE = "_manifest.json"
ATTEMPT_DIR_PATTERN = re.compile("data-[0-9a-f]{32}")
PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class PartitionOverwrite:
    """Rows to write partitioned by `PARTITION_COLUMN`, and the partition paths they replace."""

    rows: DataFrame
    replaced: Sequence[str]


@dataclass(frozen=True)
class Changes:
    """The changes that an operator makes to a set of tables.

    Attributes:
        replace: Full replacement contents, by table.
        append: Rows to append, by table.
        reports: Outputs of this run only, which later snapshots do not inherit.
        partitions: Partition overwrites, by table.
        documents: Tables with one JSON string per row, to be written as JSON Lines.
    """

    replace: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)
    partitions: dict[str, PartitionOverwrite] = field(default_factory=dict)
    documents: dict[str, DataFrame] = field(default_factory=dict)

    def __or__(self, other: "Changes") -> "Changes":
        return Changes(
            **{kind: tables | vars(other)[kind] for kind, tables in vars(self).items()}
        )


@dataclass(frozen=True)
class StoredTable:
    """The storage location and metadata of a table.

    Attributes:
        paths: The table's files or directories.
        schema: The schema as a DDL string.
        is_report: Whether the table belongs to a single run only.
        is_text: Whether the table is stored as lines of text rather than Parquet.
        highest_id: The maximum id, if the table has an id column and a job has written to it.
        range_widths: The number of round ids per partition, for each path partitioned by round.
    """

    paths: list[str]
    schema: str
    is_report: bool = False
    is_text: bool = False
    highest_id: int | None = None
    range_widths: dict[str, int] = field(default_factory=dict)


class Snapshot(Mapping[str, DataFrame]):
    """A mapping from table name to DataFrame for the tables in a directory."""

    def __init__(self, spark: SparkSession, tables: dict[str, StoredTable]):
        self.spark = spark
        self.tables = tables
        self._frames: dict[str, DataFrame] = {}
        self._highest_ids = {name: table.highest_id for name, table in tables.items()}

    @classmethod
    def open(cls, spark: SparkSession, directory: str) -> "Snapshot":
        """Open a job's output directory, or a plain directory of `<table>.parquet` entries."""
        names = files.list_names(spark, directory)
        if MANIFEST_FILE in names:
            manifest_tables = _read_manifest(spark, directory)["tables"]
            return cls(
                spark,
                {name: StoredTable(**table) for name, table in manifest_tables.items()},
            )
        root = files.qualify_path(spark, directory)
        tables = {
            name: StoredTable([f"{root}/{name}.parquet"], SCHEMAS[name])
            for name in _find_parquet_tables(names)
        }
        if not tables:
            raise FileNotFoundError(f"No tables have been published in {directory}")
        return cls(spark, tables)

    def with_table(self, name: str, directory: str | None) -> "Snapshot":
        """Return a copy of this snapshot with table `name` loaded from `directory`, if given."""
        overrides = (
            {}
            if directory is None
            else {name: Snapshot.open(self.spark, directory).tables[name]}
        )
        return Snapshot(self.spark, self.tables | overrides)

    def read(self, name: str, rounds: DataFrame | None = None) -> DataFrame:
        """Read a table. Pruning by `rounds` is best effort, so other rounds may be included."""
        table = self.tables[name]
        paths_by_width = defaultdict(list)
        for path in table.paths:
            paths_by_width[table.range_widths.get(path)].append(path)
        unranged_paths = paths_by_width.pop(None, [])
        dfs = [
            read_ranges(self.spark, paths, table.schema, width, rounds)
            for width, paths in paths_by_width.items()
        ]
        if unranged_paths or not dfs:
            file_format = "text" if table.is_text else "parquet"
            df = self.spark.read.load(unranged_paths, file_format, table.schema)
            if rounds is not None:
                # For files in posting order, min/max statistics skip those before the oldest round.
                df = df.filter(
                    col("round_id") >= rounds.agg(F.min("round_id")).scalar()
                )
            dfs.append(df)
        return reduce(DataFrame.unionByName, dfs)

    def highest_id(self, name: str) -> int:
        """Return a table's maximum id, or 0. Scans the table only if no job has written to it."""
        if self._highest_ids[name] is None:
            self._highest_ids[name] = get_max_id(self[name], ID_COLUMNS[name])
        return self._highest_ids[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.read(name)
        return self._frames[name]

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)


def is_published(spark: SparkSession, directory: str) -> bool:
    """Return whether a run has committed its manifest in `directory`."""
    return files.exists(spark, f"{directory}/{MANIFEST_FILE}")


def publish_once(
    spark: SparkSession,
    output_dir: str,
    run_params: Mapping[str, object],
    compute_changes: Callable[[], Changes],
    base: Snapshot | None = None,
) -> Snapshot:
    """Apply the computed changes to `base` and publish the result idempotently.

    Args:
        spark: The Spark session.
        output_dir: The output directory. Concurrent writers are not supported.
        run_params: The job's name and arguments, used to distinguish a rerun from a different job.
        compute_changes: Returns the changes; not called if the output is already published.
        base: The snapshot whose tables are carried over, if any.

    Raises:
        FileExistsError: The directory contains plain tables or the output of a different run.
    """
    run_params = {name: str(value) for name, value in run_params.items()}
    if is_published(apply_recommended_settings(spark), output_dir):
        previous_params = _read_manifest(spark, output_dir)["run"]
        if previous_params != run_params:
            raise FileExistsError(
                f"{output_dir} holds the result of another run: {previous_params}"
            )
        return Snapshot.open(spark, output_dir)
    if files.exists(spark, output_dir) and _find_parquet_tables(
        files.list_names(spark, output_dir)
    ):
        raise FileExistsError(
            f"{output_dir} holds input tables, which a manifest would hide"
        )

    changes, base = compute_changes(), Snapshot(spark, {}) if base is None else base
    attempt_dir = f"{files.qualify_path(spark, output_dir)}/data-{uuid4().hex}"
    writes = {
        name: partial(write, name, content, attempt_dir)
        for write, contents in [
            (_write_table, changes.replace | changes.append | changes.reports),
            (_write_partitions, changes.partitions),
            (_write_documents, changes.documents),
        ]
        for name, content in contents.items()
    }
    tables = {name: table for name, table in base.tables.items() if not table.is_report}
    for name, table in zip(writes, run_concurrently(spark, list(writes.values()))):
        if name in changes.append and name in tables:
            table = _merge_appended_table(base, name, table)
        elif name in changes.partitions and name in tables:
            retained_paths = set(tables[name].paths) - set(
                changes.partitions[name].replaced
            )
            table = replace(table, paths=sorted([*retained_paths, *table.paths]))
        tables[name] = replace(table, is_report=name in changes.reports)
    manifest = {
        "run": run_params,
        "tables": {name: vars(table) for name, table in tables.items()},
    }
    files.create_text_atomically(
        spark, f"{output_dir}/{MANIFEST_FILE}", json.dumps(manifest, indent=1)
    )
    return Snapshot(spark, tables)


def _write_table(name: str, rows: DataFrame, attempt: str) -> StoredTable:
    path = f"{attempt}/{name}.parquet"
    observation = Observation()
    table = StoredTable([path], rows.schema.toDDL())
    if ID_COLUMNS.get(name) not in rows.columns:
        rows.write.parquet(path)
        return table
    max_id = F.max(ID_COLUMNS[name]).alias("highest")
    if name in ("ledger", ARCHIVE_TABLE):
        width = get_range_width(rows.sparkSession)
        rebalanced_df = rows.select("*", round_range(width)).hint(
            "rebalance", RANGE_COLUMN
        )
        sorted_df = rebalanced_df.observe(observation, max_id).sortWithinPartitions(
            RANGE_COLUMN, *ROUND_KEY
        )
        sorted_df.write.parquet(path, partitionBy=RANGE_COLUMN)
        table = replace(table, range_widths={path: width})
    else:
        rows.observe(observation, max_id).write.parquet(path)
    return replace(table, highest_id=observation.get["highest"] or 0)


def _write_partitions(
    name: str, content: PartitionOverwrite, attempt: str
) -> StoredTable:
    path = f"{attempt}/{name}.parquet"
    df = content.rows
    df.hint("rebalance", PARTITION_COLUMN).write.parquet(
        path, partitionBy=PARTITION_COLUMN
    )
    children = files.list_names(df.sparkSession, path)
    partition_paths = [
        f"{path}/{child}"
        for child in children
        if child.startswith(f"{PARTITION_COLUMN}=")
    ]
    return StoredTable(partition_paths, df.drop(PARTITION_COLUMN).schema.toDDL())


def _write_documents(name: str, texts: DataFrame, attempt: str) -> StoredTable:
    path = f"{attempt}/{name}.jsonl"
    texts.write.text(path)
    return StoredTable([path], texts.schema.toDDL(), is_text=True)


def _merge_appended_table(
    base: Snapshot, name: str, appended: StoredTable
) -> StoredTable:
    existing = base.tables[name]
    max_id = (
        None
        if appended.highest_id is None
        else max(appended.highest_id, base.highest_id(name))
    )
    return replace(
        appended,
        paths=existing.paths + appended.paths,
        highest_id=max_id,
        range_widths=existing.range_widths | appended.range_widths,
    )


def _find_parquet_tables(names: list[str]) -> list[str]:
    return [table for table in SCHEMAS if f"{table}.parquet" in names]


def _read_manifest(spark: SparkSession, directory: str) -> dict:
    return json.loads(files.read_text(spark, f"{directory}/{MANIFEST_FILE}"))
