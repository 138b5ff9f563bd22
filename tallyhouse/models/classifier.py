"""Logistic regression training and inference shared by the risk models."""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit


def fit_and_save(
    examples: DataFrame,
    neutral_df: DataFrame,
    encoder: Transformer,
    model_dir: str,
    **params: float
) -> None:
    """Fit a binary classifier for `label` and save it with the encoder as one pipeline.

    Args:
        examples: Training data with the encoder's input columns and a boolean `label`.
        neutral_df: A single row of neutral inputs. It is added once per class, so that fitting
            succeeds even if the training data is empty or has only one class.
        encoder: Transforms the input columns into the `features` vector.
        model_dir: Output directory, which must not already exist.
        params: Hyperparameters passed to `LogisticRegression`.
    """
    prior_df = neutral_df.withColumn("label", explode(lit([False, True])))
    train_df = (
        examples.select(prior_df.columns)
        .union(prior_df)
        .withColumn("label", expr("double(label)"))
    )
    pipeline = Pipeline(
        stages=[encoder, LogisticRegression(family="binomial", **params)]
    )
    # Persist because fitting scans the input twice before caching its own internal representation.
    train_df.persist()
    try:
        pipeline.fit(train_df).save(model_dir)
    finally:
        train_df.unpersist()


def predict_risk(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's positive-class probability as a `risk` column."""
    scored_df = PipelineModel.load(model_dir).transform(examples)
    return scored_df.select(
        *examples.columns, vector_to_array("probability")[1].alias("risk")
    )
