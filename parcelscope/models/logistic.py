"""Logistic regression with an L2 penalty of half the sum of squared coefficients."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.measures import null_as_zero
from parcelscope.models.encoding import Encoder, slot_column
from parcelscope.models.training import TrainingSet
from parcelscope.sources.files import Folder
from parcelscope.sources.scratch import checkpoint

# With Newton's method every task returns a matrix, which is 4 MB at this many inputs.
MAX_NEWTON_INPUTS = 1_000
MAX_NEWTON_STEPS = 25
# Feature value of a penalty pseudo-observation. Smaller values approximate a quadratic loss more closely.
PENALTY_INPUT = 1e-3

MAX_ITERATIONS = 2_000
# The loss is a mean, so infrequent levels affect it less as the row count grows. This requires a tight tolerance.
TOLERANCE = 1e-11
# Each pass is a Spark job, so tasks smaller than this cost more to schedule than to run.
ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with one coefficient per numeric feature and one per one-hot slot."""

    encoder: Encoder
    intercept: float
    coefficients: dict[str, list[float]]

    @classmethod
    def fit(cls, training_set: TrainingSet) -> LogisticModel:
        """Fit with Newton's method, falling back to L-BFGS if there are too many inputs or it does not converge.

        The inputs are linearly dependent, so L-BFGS needs about 150 passes over the data, while Newton's
        method needs fewer than ten.
        """
        encoder = training_set.encoder
        train_df = encoder.with_vector(training_set.rows).select(
            "label", "features", training_set.weight()
        )
        num_inputs = len(encoder.scaling.means) + sum(encoder.widths.values())
        solution = (
            _fit_newton(train_df, training_set.size, num_inputs)
            if num_inputs <= MAX_NEWTON_INPUTS
            else None
        )
        intercept, coefficients = solution or _fit_lbfgs(train_df, training_set.size)
        return cls(encoder, intercept, encoder.by_feature(coefficients))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` using native column expressions. Supports streaming DataFrames."""
        terms = [
            scaled * self.coefficients[name][0]
            for name, scaled in self.encoder.scaling.columns().items()
        ]
        terms += [
            null_as_zero(F.get(F.lit(self.coefficients[name]), slot_column(name)))
            for name in self.encoder.widths
        ]
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return self.encoder.with_slots(df).select(
            *df.columns, probability.alias("probability")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its encoder to a new folder."""
        folder = Folder(spark, path)
        self.encoder.save(folder)
        folder.create_text(
            "model.json",
            json.dumps(
                {"intercept": self.intercept, "coefficients": self.coefficients}
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        folder = Folder(spark, path)
        return cls(
            Encoder.load(spark, folder), **json.loads(folder.read_text("model.json"))
        )


def _checkpoint_examples(train_df: DataFrame, row_count: int) -> DataFrame:
    return checkpoint(train_df).coalesce(math.ceil(row_count / ROWS_PER_TASK))


def _fit_newton(
    train_df: DataFrame, row_count: int, num_inputs: int
) -> tuple[float, np.ndarray] | None:
    """Fit with MLlib's iteratively reweighted least squares (IRLS), returning None if it does not converge.

    MLlib's own penalty would be rescaled in every iteration, so the L2 penalty is added as one pseudo-observation
    per input. A row with label 0.5, a single small input ``x`` and weight ``4 / x**2`` adds half that input's
    squared coefficient to the loss. These rows must exclude the intercept, so it is modelled as a final input
    that is set only on the real rows.
    """
    assembler = VectorAssembler(inputCols=["features", "one"], outputCol="inputs")
    observations_df = assembler.transform(
        train_df.withColumn("one", F.lit(1.0))
    ).select("label", "inputs", "weight")
    penalty_inputs = F.transform(
        F.sequence(F.lit(0), F.lit(num_inputs)),
        lambda index: F.when(index == F.col("id"), PENALTY_INPUT).otherwise(0.0),
    )
    penalty_df = train_df.sparkSession.range(num_inputs, numPartitions=1).select(
        F.lit(0.5), array_to_vector(penalty_inputs), F.lit(4 / PENALTY_INPUT**2)
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="inputs",
        weightCol="weight",
        fitIntercept=False,
        maxIter=MAX_NEWTON_STEPS,
    ).fit(_checkpoint_examples(observations_df, row_count).union(penalty_df))
    solution = model.coefficients.toArray()
    converged = (
        model.summary.numIterations < MAX_NEWTON_STEPS and np.isfinite(solution).all()
    )
    return (float(solution[-1]), solution[:-1]) if converged else None


def _fit_lbfgs(train_df: DataFrame, row_count: int) -> tuple[float, np.ndarray]:
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(_checkpoint_examples(train_df, row_count))
    return model.intercept, model.coefficients.toArray()
