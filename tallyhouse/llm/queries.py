"""Predefined corpus queries. Each takes a session and a table directory and returns a DataFrame.

Queries that train a model exclude one fold of the documents from training and flag it `held_out`,
so accuracy can be evaluated from the query's output. Where a query can be expressed in SQL,
`sql/<query>.sql` holds the DuckDB equivalent.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast, col, crc32, expr, sha2

from tallyhouse.llm import (
    boilerplate,
    clustering,
    filter_audit,
    jaccard,
    language,
    mixing,
    neighbours,
    packing,
    quality,
    scoring,
    subword_classifier,
    toxicity,
)
from tallyhouse.llm.support.frames import stored
from tallyhouse.llm.support.tokenizer import load_ranks, token_count
from tallyhouse.llm.support.web import extract_host, extract_visible_text


def get_query_sql(name: str) -> str:
    """Return the DuckDB SQL for the named query."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` assigns a document to `fold`; false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = held_out(1, 3)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "n_sentences",
        "offending",
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose ID is a multiple of 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search_index(index, embeddings.filter("vec_id % 100 = 0"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences, keeping near-duplicates apart."""
    # Count tokens first so the text column stays out of the join with the clusters.
    n_tokens = token_count("text", load_ranks(spark))
    docs = read_table(spark, sf_dir, "documents").withColumn("n_tokens", n_tokens)
    return packing.pack_sequences(
        jaccard.with_clusters(docs), "n_tokens", cluster="cluster"
    )


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove lines that are common on its host."""
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id",
        extract_host("url").alias("host"),
        extract_visible_text("html").alias("text"),
    )
    # Materialize the text: the operator scans it twice, and extraction costs far more than a read.
    return boilerplate.drop_boilerplate(stored(pages))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return jaccard.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document span's position, if any, in an equally weighted mix of the sources."""
    mixed = mixing.mix_blocks(read_table(spark, sf_dir, "documents"))
    return mixed.select(
        "doc_id", "source", *mixing.SPAN_COLUMNS, *mixing.SCHEDULE_COLUMNS
    )


def code_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with context-tree weighting and a unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = held_out(2, 7)
    return scoring.score_texts(
        docs, ~is_held_out, keep=["doc_id", is_held_out.alias("held_out")]
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's quality metrics, using those labelled good as the trusted set."""
    docs = read_table(spark, sf_dir, "documents")
    trusted = read_table(spark, sf_dir, "labels").filter("quality = 1")
    return quality.evaluate_quality(
        docs, quality.fit_likelihood_ratios(docs, trusted)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and language family."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = held_out(2, 4)
    model = language.fit_language_model(docs.filter(~is_held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per language, what five common filters remove in each of their 120 orderings.

    The filters reject texts that are short (A), repetitive (B), heavily capitalized (C), contain
    markup symbols (D) or are duplicates (E).
    """
    metrics = filter_audit.add_text_metrics(
        read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    )
    metrics = stored(
        metrics.withColumn("digest", filter_audit.text_digest()).drop("text")
    )
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(
            expr("bool_or(quality = 1) AS is_good"),
            expr("bool_or(toxic = 1) AS is_toxic"),
        )
    )
    audit = filter_audit.audit_filters(
        filter_audit.flag_duplicates(metrics).join(labels, "doc_id", "left"),
        {
            "A": expr("n_words < 200"),
            "B": expr("100 * n_distinct_words < 50 * n_words"),
            "C": expr("100 * n_capitals > 3 * n_code_points"),
            "D": expr("n_symbols > 0"),
            "E": col("is_copy"),
        },
        part="lang",
        losses={"good_lost": col("is_good"), "toxic_lost": col("is_toxic")},
    )
    return audit.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each vector to one of 40 clusters, and include the inertia and a centroid hash."""
    result = clustering.cluster_vectors(
        read_table(spark, sf_dir, "embeddings"), dimensions=64, clusters=40, seed=2
    )
    clusters = result.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        result.clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "digest"
        ),
    )
    return result.members.join(broadcast(clusters), "cluster").selectExpr(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "digest AS centroid_sha256",
        "n_measured",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality from learned subword embeddings."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = held_out(0, 5)
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    model = subword_classifier.fit_classifier(docs, labels)
    return subword_classifier.score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
