"""Estimate the value of the items in trade proposals.

The model is a lookup table of median unit prices, which is robust to outliers. An item is priced
by its resource number and name together. If that pair has too few observations, the lookup falls
back to the name, then the number, then the global median.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    min_by,
    percentile_approx,
    posexplode,
    trim,
    when,
)

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.chat.content import explode_proposal_items

_ITEM_KEY = ["message_id", "side", "item_no"]
_ALL_GOODS = "all"


def _price_lookup_keys() -> Column:
    """Return an item's price lookup keys, ordered from most to least specific."""
    number_key = concat(lit("number="), col("resource_no").cast("string"))
    name_key = concat(lit("name="), lower(trim("name")))
    return array_compact(
        array(
            concat(number_key, lit(" "), name_key),
            name_key,
            number_key,
            lit(_ALL_GOODS),
        )
    )


def train(
    messages: DataFrame, cutoff: datetime, model_dir: str, min_items: int = 5
) -> None:
    """Compute and save median unit prices from the items sent before `cutoff`.

    Every key except the global fallback requires at least `min_items` observations.
    """
    (
        explode_proposal_items(messages.filter(col("ts") < timestamp_literal(cutoff)))
        .filter("qty > 0 AND estimated_value > 0")
        .withColumn("good", explode(_price_lookup_keys()))
        .groupBy("good")
        .agg(
            percentile_approx(col("estimated_value") / col("qty"), 0.5).alias(
                "unit_value"
            ),
            count("*").alias("item_count"),
        )
        .filter((col("item_count") >= min_items) | (col("good") == _ALL_GOODS))
        .write.parquet(model_dir)
    )


def score(messages: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Return `predicted_value` for each item sent at or after `cutoff`, or 0 if no prices exist."""
    prices_df = messages.sparkSession.read.schema(
        "good string, unit_value double"
    ).parquet(model_dir)
    unit_price = min_by("unit_value", when(isnotnull("unit_value"), col("choice")))
    predicted_value = col("qty") * coalesce(unit_price, lit(0.0))
    return (
        explode_proposal_items(messages.filter(col("ts") >= timestamp_literal(cutoff)))
        .filter("qty > 0")
        .select(
            *_ITEM_KEY,
            "estimated_value",
            "qty",
            posexplode(_price_lookup_keys()).alias("choice", "good")
        )
        .join(prices_df, "good", "left")
        .groupBy(*_ITEM_KEY, "estimated_value", "qty")
        .agg(predicted_value.alias("predicted_value"))
        .drop("qty")
    )
