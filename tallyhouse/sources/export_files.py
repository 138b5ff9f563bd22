"""Infer the source and format of each export file from its path."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

from tallyhouse.sources import files
from tallyhouse.sources.documents import DOCUMENT_SOURCES
from tallyhouse.sources.dump_schema import TABLES
from tallyhouse.sources.snapshots import ATTEMPT_DIR_PATTERN

SourceOverrides = Mapping[str, str | None]
"""Maps glob patterns such as `backup/msg-*` to a source, or to None to skip the matching files."""

SOURCES = [*TABLES, *DOCUMENT_SOURCES]

# Maps the chat database's two exported collection names to their sources.
_COLLECTION_TO_SOURCE = {"mensajes": "messages", "partidas": "chats"}

_STAMP_PATTERN = r"(?:(?:part|v)[-_ ]?)?\d[\dtz]*"
_SOURCE_NAME_PATTERN = re.compile(
    rf"(?:{_STAMP_PATTERN}[-_ ])*({'|'.join([*SOURCES, *_COLLECTION_TO_SOURCE])})\d*(?:[-_ ]{_STAMP_PATTERN})*"
)
_EXTENSION_PATTERN = re.compile(
    r"\.(jsonl|ndjson|json|csv|parquet)(?:\.(?:gz|bz2|deflate|lz4|snappy))?(?=$|/part-[^/]*$)"
)


@dataclass(frozen=True)
class ExportFile:
    """A file or Parquet table, with its export-relative path. Unknown source or format is None."""

    path: str
    source: str | None
    form: str | None


def infer_source(path: str) -> str | None:
    """Infer the source from a path, or return None unless exactly one source matches.

    A source name must be delimited by slashes or dots, optionally with dates and part numbers:
    `ledger-2025.csv`, `messages_part2.jsonl`, `local.mensajes.json`, `2025-03/stock/0001.csv`.
    """
    matches = filter(
        None, map(_SOURCE_NAME_PATTERN.fullmatch, re.split(r"[./]", path.lower()))
    )
    candidates = {_COLLECTION_TO_SOURCE.get(match[1], match[1]) for match in matches}
    return candidates.pop() if len(candidates) == 1 else None


def mentions_source(path: str) -> bool:
    """Return whether the path contains any source name as a substring."""
    return any(name in path.lower() for name in [*SOURCES, *_COLLECTION_TO_SOURCE])


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entries, excluding job attempt directories and hidden `_*` or `.*` names."""
    names = files.list_names(spark, folder)
    return [
        name
        for name in names
        if not (name.startswith(("_", ".")) or ATTEMPT_DIR_PATTERN.fullmatch(name))
    ]


def list_export_files(
    spark: SparkSession,
    folder: str,
    entries: list[str],
    source_overrides: SourceOverrides,
) -> list[ExportFile]:
    """Recursively list the files under `entries`, except those that `source_overrides` skips.

    The first pattern that matches a file or a parent folder overrides the inferred source.
    """
    if unknown_sources := set(source_overrides.values()) - {*SOURCES, None}:
        raise ValueError(f"No source is called {', '.join(sorted(unknown_sources))}.")
    input_files = []
    for path in _walk_files(spark, folder, entries):
        matched_sources = [
            source
            for pattern, source in source_overrides.items()
            if fnmatchcase(path, pattern) or fnmatchcase(path, f"{pattern}/*")
        ]
        if matched_sources[:1] != [None]:
            extensions = _EXTENSION_PATTERN.findall(path.lower())
            source = matched_sources[0] if matched_sources else infer_source(path)
            input_files.append(
                ExportFile(path, source, extensions[-1] if extensions else None)
            )
    return input_files


def validate_export_files(folder: str, input_files: list[ExportFile]) -> None:
    """Raise a ValueError listing any files with an unknown format or source."""
    unknown_format_paths = ", ".join(
        file.path for file in input_files if file.form is None
    )
    unknown_source_paths = ", ".join(
        file.path for file in input_files if file.form and file.source is None
    )
    errors = [
        f"files of no known {attribute}: {paths}"
        for attribute, paths in (
            ("form", unknown_format_paths),
            ("source", unknown_source_paths),
        )
        if paths
    ]
    if errors:
        raise ValueError(
            f"{folder} holds {'; and '.join(errors)}. Rename them, or assign or skip them by"
            " a pattern in `sources`."
        )


def _walk_files(spark: SparkSession, folder: str, names: list[str]) -> Iterator[str]:
    for name in names:
        # Read a Parquet table from its root so that Spark discovers its partition columns.
        if name.endswith(".parquet") or files.is_file(spark, f"{folder}/{name}"):
            yield name
        else:
            children = list_visible_names(spark, f"{folder}/{name}")
            yield from _walk_files(
                spark, folder, [f"{name}/{child}" for child in children]
            )
