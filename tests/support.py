"""Test helpers for building small tables and comparing results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.queries import load_sql
from tallyhouse.sources.schemas import SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def timestamp_at_minute(minutes):
    return START_TIME + timedelta(minutes=minutes)


def create_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the declared schema. Missing fields are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_state(spark, **rows_by_table):
    """Create a DataFrame for every table. Omitted tables are empty."""
    return {
        name: spark.createDataFrame(
            create_arrow_table(name, rows_by_table.get(name, []))
        )
        for name in SCHEMAS
    }


def add_file_atomically(data_dir, table_name, rows):
    """Atomically add a Parquet file to a table so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_draft"
    final_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), temp_path)
    temp_path.rename(final_path)


def write_tables(data_dir, **rows_by_table):
    """Write every table to `data_dir`. Omitted tables are empty."""
    for name in SCHEMAS:
        add_file_atomically(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def _list_tables(data_dir):
    return [name for name in SCHEMAS if Path(data_dir, f"{name}.parquet").exists()]


def read_tables(data_dir):
    """Read each table in `data_dir` as a list of dicts."""
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in _list_tables(data_dir)
    }
    return {name: table.to_pylist() for name, table in tables.items()}


def collect_rows(df: DataFrame):
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns):
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values())
        for row in collect_rows(df.select(*columns).orderBy(*columns))
    ]


def get_operator_row_counts(
    df: DataFrame, operator: str, metric: str = "numOutputRows"
):
    """Execute `df` and return (description, metric value) for each matching operator in its plan."""

    def walk(node):
        if node.nodeName() == operator:
            yield node.simpleString(100), node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def run_duckdb_query(data_dir, sql):
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection.sql(sql).to_arrow_table().to_pylist()


def run_reference_query(data_dir, query_name):
    return run_duckdb_query(data_dir, load_sql(query_name))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(item)) for name, item in sorted(value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, ignoring order but counting duplicates."""
    actual, expected = (
        Counter(
            map(
                _normalize_value,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"
