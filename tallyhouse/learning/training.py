"""Shared helpers for training and persisting supervised models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tallyhouse.sources.tables import create_local_df


def vectorize_features(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to an MLlib vector."""
    return df.withColumn("features", array_to_vector("features"))


def train(
    estimator: Estimator,
    examples: DataFrame,
    num_features: int,
    prior_labels: Sequence[float],
    model_path: str,
) -> Model:
    """Fit ``label`` on ``features``, save the model to ``model_path`` and return it reloaded.

    One example with all-zero features is added per neutral label in ``prior_labels`` as a weak
    prior. If the history is too short to yield any examples, the model then predicts no effect
    instead of failing the job.
    """
    prior_examples = create_local_df(
        examples.sparkSession,
        [([0.0] * num_features, label) for label in prior_labels],
        "features array<double>, label double",
    )
    model = estimator.fit(
        vectorize_features(
            examples.select(prior_examples.columns).union(prior_examples)
        )
    )
    model.save(model_path)
    return type(model).load(model_path)
