"""Predict which messages will be reported, so that moderators can prioritise them.

The model is a logistic regression over hashed tokens from the full text plus the message's sender,
kind and visibility. Feature hashing keeps the model size fixed as the vocabulary grows.
"""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
)

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.models.classifier import fit_and_save, predict_risk
from tallyhouse.operators.chat.fields import report_count

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"
_CATEGORICAL_COLUMNS = ["sender", "visibility", "content.kind"]


def _build_examples(messages: DataFrame) -> DataFrame:
    """Tokenise and label messages, excluding moderator-replaced texts to avoid label leakage."""
    word_tokens = regexp_extract_all(lower("content.text"), lit(_TOKEN_PATTERN), 0)
    category_tokens = [concat_ws("=", lit(name), name) for name in _CATEGORICAL_COLUMNS]
    return messages.filter(
        "content.text IS NOT NULL AND content.original_hash IS NULL"
    ).select(
        "message_id",
        concat(word_tokens, array(*category_tokens)).alias("tokens"),
        (report_count() > 0).alias("label"),
    )


def train(
    messages: DataFrame, cutoff: datetime, model_dir: str, hash_bits: int = 16
) -> None:
    """Train on the messages sent before `cutoff`."""
    fit_and_save(
        _build_examples(messages.filter(col("ts") < timestamp_literal(cutoff))),
        messages.sparkSession.sql("SELECT CAST(array() AS array<string>) AS tokens"),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=2**hash_bits,
            binary=True,
        ),
        model_dir,
        regParam=0.1,
        maxIter=8,
    )


def score(messages: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Return predicted `risk` and actual `reported` for messages sent at or after `cutoff`."""
    scored_df = predict_risk(
        _build_examples(messages.filter(col("ts") >= timestamp_literal(cutoff))),
        model_dir,
    )
    return scored_df.select("message_id", col("label").alias("reported"), "risk")
