"""Cluster players into segments by chat behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, ln

from tallyhouse.operators.chat.fields import is_private, like_count, only, report_count
from tallyhouse.plans.scratch import materialize

_SHARE_COLUMNS = ["private_share", "liked_share", "reported_share"]


def build_sender_profiles(messages: DataFrame) -> DataFrame:
    """Compute each sender's message count and shares of private, liked and reported messages."""

    def share_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return (
        only(messages, sender=None)
        .groupBy(col("sender").alias("alias"))
        .agg(
            count("*").alias("message_count"),
            share_where(is_private()).alias("private_share"),
            share_where(like_count() > 0).alias("liked_share"),
            share_where(report_count() > 0).alias("reported_share"),
        )
    )


def player_segments(messages: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each player's profile and `segment`, assigned by k-means on standardised features."""
    profiles_df = materialize(build_sender_profiles(messages))
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", lit(0).cast("bigint"))
    assembler = VectorAssembler(
        inputCols=["volume", *_SHARE_COLUMNS], outputCol="point"
    )
    vectors_df = assembler.transform(
        profiles_df.withColumn("volume", ln("message_count"))
    )
    scaled_df = (
        StandardScaler(inputCol="point", outputCol="features")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    clustered_df = (
        KMeans(k=segments, seed=seed, solver="row").fit(scaled_df).transform(scaled_df)
    )
    return clustered_df.select(
        *profiles_df.columns, col("prediction").cast("bigint").alias("segment")
    )
