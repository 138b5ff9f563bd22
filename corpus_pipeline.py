"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last preserve the input columns, regardless of their names. Every stage processes
texts of any length without truncation and returns an empty DataFrame for empty input.

    python corpus_pipeline.py <table directory> <output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse import build_session
from tallyhouse.llm import boilerplate, jaccard, mixing, packing, toxicity
from tallyhouse.llm.queries import read_table
from tallyhouse.llm.support.frames import apply_preserving_schema
from tallyhouse.llm.support.tokenizer import load_ranks, token_count
from tallyhouse.plans.scratch import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`.

    Null and empty texts are kept. Documents scoring exactly at the threshold are dropped.
    Duplicate rows get the same prediction.
    """
    model = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return apply_preserving_schema(
        docs, lambda df: toxicity.score_toxicity(df, model).filter("predicted = 0")
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur frequently within a source, treating each source as a site.

    Exact duplicates, near-duplicates and duplicate rows count as one page, so a heavily duplicated
    text reaches the next stage intact. No rows are dropped. Null texts stay null, null sources are
    grouped as one site, and lines whose frequency equals the ratio threshold are kept.
    """

    def remove_boilerplate(df: DataFrame) -> DataFrame:
        clustered_df = jaccard.with_clusters(df)
        return boilerplate.drop_boilerplate(
            clustered_df, host="source", cluster="cluster"
        )

    cleaned_df = apply_preserving_schema(docs, remove_boilerplate)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Ties on id are broken by row hash, and duplicate rows are reduced to one. Null and empty texts
    never match another document and are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select an evenly weighted mix of sources and sort the rows by the mixing schedule.

    Documents are never split, so the bound documented in `mixing.mix_sources` applies. A null
    source is treated as its own source, a null or empty text counts as one byte, and duplicate rows
    count as separate documents. Ties between sources are broken by name.
    """
    return apply_preserving_schema(
        docs, lambda df: mixing.sort_by_mix_order(mixing.mix_sources(df))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences in file order, which preserves the source mix.

    Long texts are split into chunks. A null or empty text produces a row with no sequence.
    Duplicate rows are packed separately. Ties between equally full sequences go to the older one.
    """
    n_tokens = token_count("text", load_ranks(spark))
    return packing.pack_sequences(docs, n_tokens, order=packing.file_order_keys())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes Parquet to `<output>/<stage>`, which the next stage reads. `output` defaults
    to a new directory under `spark.checkpoint.dir`. Existing data is never overwritten.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
