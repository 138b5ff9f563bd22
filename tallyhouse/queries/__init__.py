"""Predefined queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Queries that write data run the full job into a new directory under `spark.checkpoint.dir` and
return the published output. To set the output directory, timestamp or rules, call the job or
operator directly.

`sql/<query>.sql` contains the equivalent DuckDB query, where it can be expressed in plain SQL.
"""

import re
from datetime import UTC, datetime
from importlib.resources import files

AS_OF = datetime(2025, 7, 1, tzinfo=UTC)
"""The fixed timestamp that the predefined queries use as the current time."""


def load_sql(name: str) -> str:
    """Load a query's DuckDB SQL, recursively replacing each `{{part}}` with `sql/<part>.sql`."""
    template = (
        files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), template)
