"""Standardisation using the population standard deviation. MLlib's scaler uses the sample standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScalingStats:
    """The mean and standard deviation of each column."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> ScalingStats:
        """Compute per-column statistics, using a standard deviation of 1 for constant columns.

        Constant columns are detected by comparing min and max, since a computed deviation is rarely exactly 0.
        """
        has_variance = {name: F.min(name) < F.max(name) for name in columns}
        means, deviations = df.agg(
            F.array(
                *(
                    F.coalesce(
                        F.when(has_variance[name], F.avg(name)), F.min(name), F.lit(0.0)
                    )
                    for name in columns
                )
            ),
            F.array(
                *(
                    F.when(has_variance[name], F.stddev_pop(name)).otherwise(1.0)
                    for name in columns
                )
            ),
        ).first()
        return cls(dict(zip(columns, means)), dict(zip(columns, deviations)))

    def columns(self) -> dict[str, Column]:
        """Return the standardised column expressions, keyed by column name."""
        return {
            name: (F.col(name) - mean) / self.deviations[name]
            for name, mean in self.means.items()
        }
