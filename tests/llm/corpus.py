"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa

from tallyhouse.llm.queries import get_query_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Output and intermediate column names used by the operators, plus one name that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "score predicted row key size count slot block piece position fingerprint host site word"
    " trusted train draw bytes length n_tokens kept family offset identity rank_0 a.b"
).split()

_SYLLABLES = "ba co di fu ge ha ki lo mu ne po ra si tu vo".split()


def generate_words(rng: random.Random, count: int, syllables=_SYLLABLES) -> list[str]:
    """Generate `count` random words of one to three syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "one two three",
    "École ÉCOLE straße x y 漢字。かな 😀😀 \x00 \x1f",
    "12 34 ... !?",
    "same line\nsame line\n\n \n \nsame line\r\nother",
    "la " * 300,
    "x" * 300_000,
    " ".join(generate_words(random.Random(0), 60_000)),
]


def documents(spark, texts, ids=None, sources=None, langs=None, partitions=3):
    """Create a DataFrame of documents. IDs default to a sequence starting at 0."""
    nulls = [None] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    columns = [
        ids or range(len(texts)),
        texts,
        langs or nulls,
        sources or nulls,
        lengths,
    ]
    table = pa.table([list(column) for column in columns], schema=DOCUMENT_SCHEMA)
    return spark.createDataFrame(table).repartition(partitions, "doc_id")


def create_edge_case_documents(spark):
    """Create documents with edge-case texts, a duplicate row, a duplicate ID and a null ID.

    Extra columns are added to test for column name collisions.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a text of its own under a taken id",
        "no id at all",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, 4, None]
    sources = [None if doc_id is None or doc_id % 3 == 0 else "web" for doc_id in ids]
    docs_df = documents(spark, texts, ids, sources)
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_rows(df)}


def run_reference_query(folder, table, query_name):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection.sql(get_query_sql(query_name)).to_arrow_table().to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
