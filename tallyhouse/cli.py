"""Command-line interface with one subcommand per job or stream, and `query` for built-in queries."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal
from types import ModuleType

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import jobs, streaming
from tallyhouse.functions.times import to_utc
from tallyhouse.queries import chat, economy, insights, loads, players, streams
from tallyhouse.rules import Rules
from tallyhouse.session import build_session
from tallyhouse.sources.export_files import SourceOverrides
from tallyhouse.sources.snapshots import Snapshot
from tallyhouse.streaming.runner import Pace

# Option parsers keyed by parameter type annotation. Other types are passed through as strings.
_ARG_PARSERS = {
    int: int,
    datetime: lambda text: to_utc(datetime.fromisoformat(text)),
    Rules: lambda text: Rules(**json.loads(text, parse_float=Decimal)),
    SourceOverrides | None: json.loads,
    Pace: lambda text: Pace(**json.loads(text)),
}

_HELP = {
    "state": "a folder of tables, or the output of an earlier job",
    "tables": "a folder of tables, or the output of an earlier job",
    "requests": "a folder that holds the requests table",
    "moves": "a folder that holds the moves table",
    "games": "a Parquet table with the game_id of the games to advance",
    "table": "the table to delete from",
    "keys": "a Parquet table with the primary keys of the rows to delete",
    "export": "a folder that holds the dump_lines table, or files named after their source",
    "sources": 'what files hold whose names do not tell, such as {"m-*": "messages", "*.md": null}',
    "aliases": "a Parquet table with the alias of each player to erase",
    "players": "a Parquet table with the alias of each registered player",
    "messages": "a folder that holds the messages table; by default the state",
    "archive": "the output of an earlier run, if the state does not carry its archive",
    "close_from": "how to close a round: from the ledger or from stock",
    "source": "a folder in whose tables the new files arrive",
    "output": "the folder to write to",
    "as_of": "the time to take as now, in ISO-8601; UTC unless it has an offset",
    "rules": 'the rules that differ from the standard ones, such as {"pbn_quota": 2500}',
    "pace": 'such as {"interval": "1 minute"}; by default the stream stops when it has caught up',
}


def _collect_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__.startswith(module.__name__) and not name.startswith("_")
    }


def get_builtin_queries() -> dict[str, Callable]:
    """Return all built-in queries, keyed by name."""
    return _collect_functions(loads, economy, chat, players, insights, streams)


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a built-in query on a table directory and write the result or show its first rows."""
    queries = get_builtin_queries()
    if name not in queries:
        raise SystemExit(
            f"No query is named {name}. Choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, tables)
    if output is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in {
        **_collect_functions(jobs, streaming),
        "query": query,
    }.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_ARG_PARSERS.get(parameter.annotation, str),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=_HELP.get(parameter.name),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected subcommand."""
    arguments = vars(_build_parser().parse_args(argv))
    result = arguments.pop("function")(build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, Snapshot):
        print(f"Published in {arguments['output']}: {', '.join(sorted(result))}")
