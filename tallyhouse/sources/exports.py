"""Read the lines of an export from any supported file format."""

import csv
import re
import warnings
from collections import defaultdict
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    format_string,
    lit,
    max_by,
    min_by,
    regexp_count,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from tallyhouse.plans.ordering import assign_ids
from tallyhouse.plans.scratch import as_table
from tallyhouse.session import run_concurrently
from tallyhouse.sources import export_files, json_arrays
from tallyhouse.sources.export_files import ExportFile, SourceOverrides
from tallyhouse.sources.json_arrays import with_file_position
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.snapshots import Snapshot, is_published

_DUMP_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Matches a newline before or after an object where a single JSON value would require a comma.
_RECORD_BOUNDARY_PATTERN = r"[^\s\[:][ \t\r]*+\n\s*+\{|\}[ \t\r]*+\n\s*+[^}\]]"


def read_export(
    spark: SparkSession, folder: str, sources: SourceOverrides | None = None
) -> DataFrame:
    """Read the export in `folder` as rows of `line_id`, `source` and `body`.

    Every file is either read or reported in an error. Its source is taken from `sources` or
    inferred from its path; see `export_files.infer_source`. Its extension, ignoring any
    compression suffix, determines its format:

    - `.jsonl` and `.ndjson` contain one JSON value per line.
    - `.json` contains either the same, or a single array or object of any size and indentation.
    - `.csv` (with a header) and `.parquet` contain table rows. Missing columns count as omitted.
      Columns and types may differ between files or Parquet tables, and column names are
      case-insensitive. Booleans are converted to flags.

    Files are split across tasks unless their compression codec or a multiline CSV field prevents
    it. Line IDs are assigned in order of file name, then position within the file.

    A state folder can also be read as an export. It yields its `dump_lines` table, followed by its
    published documents and any extra files next to its tables. In a state folder, a file whose
    path contains no source name only triggers a warning.

    Raises:
        ValueError: A file has an unknown format or source, or a header has duplicate columns.
    """
    entries = export_files.list_visible_names(spark, folder)
    dump_lines = spark.createDataFrame([], SCHEMAS["dump_lines"]).limit(0)
    if "dump_lines.parquet" in entries or not entries or is_published(spark, folder):
        state = Snapshot.open(spark, folder)
        input_files = _list_state_folder_exports(state, folder, entries, sources or {})
        if "dump_lines" in state or not input_files:
            dump_lines = state["dump_lines"]
    else:
        input_files = export_files.list_export_files(
            spark, folder, entries, sources or {}
        )
    export_files.validate_export_files(folder, input_files)
    if not input_files:
        return _repartition_if_small(dump_lines)

    path_groups = defaultdict(list)
    for file in input_files:
        path_groups[file.source, file.form].append(
            _escape_glob(f"{folder}/{file.path}")
        )
    readers = {
        "jsonl": _read_text_lines,
        "ndjson": _read_text_lines,
        "json": _read_json,
        "csv": _read_csv,
        "parquet": _read_parquet,
    }
    source_dfs = [
        readers[file_format](spark, paths).withColumn("source", lit(source))
        for (source, file_format), paths in path_groups.items()
    ]
    raw_lines = as_table(reduce(DataFrame.unionByName, source_dfs))
    lines = assign_ids(raw_lines, dump_lines, "line_id", ["file", "block", "place"])
    return dump_lines.unionByName(lines.select(dump_lines.columns))


def _list_state_folder_exports(
    state: Snapshot, folder: str, entries: list[str], sources: SourceOverrides
) -> list[ExportFile]:
    """List a state folder's published documents and any extra files next to its tables."""
    table_entries = {f"{table}.parquet" for table in SCHEMAS}
    export_entries = [name for name in entries if name not in table_entries]
    published_paths = [
        path for table in state.tables.values() if table.is_text for path in table.paths
    ]
    export_entries += ["/".join(path.split("/")[-2:]) for path in published_paths]
    input_files = []
    for file in export_files.list_export_files(
        state.spark, folder, export_entries, sources
    ):
        if file.source or export_files.mentions_source(file.path):
            input_files.append(file)
        elif file.form != "parquet":
            warnings.warn(
                f"{folder}/{file.path} names no source and is not read.", stacklevel=3
            )
    return input_files


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _group_files_by(df: DataFrame, *aggregates: Column) -> dict[tuple, list[str]]:
    """Group the paths of the files in `df` by the values of the given per-file aggregates."""
    path_groups = defaultdict(list)
    for file, *values in df.groupBy("file").agg(*aggregates).collect():
        path_groups[tuple(values)].append(_escape_glob(unquote(file)))
    return path_groups


def _read_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return with_file_position(spark.read.text(paths), col("value"))


def _read_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each CSV row as a JSON object. Rows with the wrong field count keep their raw text."""
    csv_options = {"header": True, "escape": '"'}
    lines = _read_text_lines(spark, paths).filter("body != ''")
    first_line = min_by("body", struct("block", "place"))
    has_open_quote = bool_or(regexp_count("body", lit('"')) % 2 == 1)
    result_df = lines.limit(0)
    for (header, is_multiline), group_paths in _group_files_by(
        lines, first_line, has_open_quote
    ).items():
        column_names = list(filter(None, next(csv.reader([header.lower()]))))
        if len(set(column_names)) < len(column_names):
            raise ValueError(
                f"A column is named twice in the header of {', '.join(group_paths)}."
            )
        header_schema = spark.read.csv(group_paths[0], **csv_options).schema
        # Longer than every header name, so it cannot collide with any of them.
        corrupt_record_col = "_" * (1 + max(map(len, header_schema.names), default=0))
        schema = StructType(list(header_schema)).add(corrupt_record_col, "string")
        csv_df = spark.read.csv(
            group_paths,
            schema,
            multiLine=is_multiline,
            columnNameOfCorruptRecord=corrupt_record_col,
            **csv_options,
        )
        result_df = result_df.union(
            with_file_position(
                csv_df, coalesce(corrupt_record_col, _serialize_row(header_schema))
            )
        )
    return result_df


def _read_parquet(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each Parquet row as a JSON object, using one scan per distinct schema.

    Merging schemas across all paths would turn omitted columns into nulls, bypassing defaults.
    """

    def read_schema(path: str) -> StructType:
        return spark.read.parquet(path, mergeSchema=True).schema

    paths_by_schema = defaultdict(list)
    for path, schema in zip(
        paths, run_concurrently(spark, [partial(read_schema, p) for p in paths])
    ):
        paths_by_schema[schema].append(path)
    reader = spark.read.option("ignoreInvalidPartitionPaths", True)
    scans = (
        with_file_position(
            reader.schema(schema).parquet(*group_paths), _serialize_row(schema)
        )
        for schema, group_paths in paths_by_schema.items()
    )
    return reduce(DataFrame.union, scans)


def _serialize_row(schema: StructType) -> Column:
    values = (_format_dump_value(field).alias(field.name.lower()) for field in schema)
    return to_json(struct(*values), _DUMP_JSON_OPTIONS)


def _format_dump_value(field: StructField) -> Column:
    """Format a column for a dump: booleans as S or N, and floats without scientific notation."""
    value = col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, BooleanType):
        return when(value, "S").when(~value, "N")
    if isinstance(field.dataType, FloatType | DoubleType):
        # Cast via string so that widening a float to a double adds no spurious digits.
        formatted = format_string("%.10f", value.cast("string").cast("double"))
        return when(value.isNotNull(), regexp_replace(formatted, r"\.?0+$", ""))
    return value


def _read_json(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read newline-delimited JSON files by line and all other JSON files by element."""
    fragments = json_arrays.read_fragments(spark, paths)
    has_records = bool_or(col("body").rlike(_RECORD_BOUNDARY_PATTERN)).alias(
        "has_records"
    )
    splits = fragments.groupBy("file", "block").agg(
        has_records, *json_arrays.outer_bracket_aggregates()
    )
    is_array = min_by("opens_array", "block") & max_by("closes_array", "block")
    path_groups = _group_files_by(splits.dropna(), bool_or("has_records") & ~is_array)
    jsonl_paths = path_groups[True,]
    json_paths = path_groups[False,]
    lines = (
        _read_text_lines(spark, jsonl_paths).filter("body != ''")
        if jsonl_paths
        else fragments.limit(0)
    )
    return (
        lines.union(json_arrays.read_elements(spark, json_paths))
        if json_paths
        else lines
    )


def _repartition_if_small(lines: DataFrame) -> DataFrame:
    """Repartition an export with too few partitions, as parsing costs far more than a shuffle."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if 2 * lines.rdd.getNumPartitions() > parallelism:
        return lines
    return lines.repartitionByRange(parallelism, "source", "line_id")
