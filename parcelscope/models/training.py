"""The classifier protocol, and the training data and preprocessing shared by all classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.models.encoding import Encoder
from parcelscope.models.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from parcelscope.models.split import class_weights


class Classifier(Protocol):
    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, the predicted probability of label 1, to a DataFrame of raw features."""


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with their fitted encoder, per-label row counts and class weights."""

    rows: DataFrame
    encoder: Encoder
    label_rows: dict[int, int]
    weights: dict[int, float]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        numeric_cols: Sequence[str] = NUMERIC_FEATURES,
        categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
        balanced: bool = True,
    ) -> TrainingSet:
        """Build a training set from materialised rows.

        Balanced weights upweight the minority class but overestimate its probability.
        """
        label_stats = class_weights(
            rows.groupBy("label").agg(F.count("*").alias("train_rows"))
        ).collect()
        missing_labels = {0, 1} - {row.label for row in label_stats}
        if missing_labels:
            raise ValueError(
                f"The training rows lack label {' and '.join(map(str, sorted(missing_labels)))}"
            )
        weights = {row.label: row.weight if balanced else 1.0 for row in label_stats}
        label_counts = {row.label: row.train_rows for row in label_stats}
        return cls(
            rows,
            Encoder.fit(rows, numeric_cols, categorical_cols),
            label_counts,
            weights,
        )

    @property
    def size(self) -> int:
        return sum(self.label_rows.values())

    def weight(self) -> Column:
        """Return the sample weight column. The weights sum to ``size``."""
        return (
            F.when(F.col("label") == 1, self.weights[1])
            .otherwise(self.weights[0])
            .alias("weight")
        )
