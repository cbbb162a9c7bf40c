"""Feature standardisation and one-hot encoding, both fitted on training data only."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions.measures import null_as_zero
from parcelscope.operators.joins import lookup, union_by_name
from parcelscope.operators.scaling import ScalingStats
from parcelscope.sources.files import Folder
from parcelscope.sources.scratch import materialize_to_parquet

# Levels with fewer training rows than this share one indicator.
MIN_LEVEL_ROWS = 20


def fit_vocabulary(
    train_df: DataFrame, features: Sequence[str], min_rows: int = MIN_LEVEL_ROWS
) -> DataFrame:
    """Return ``(feature, level, train_rows, kind, slot)`` for every level in the training data.

    Frequent levels get slots (one-hot indexes) from 0 in lexicographic order, and rare levels share the next slot.
    The result is a materialised table rather than a dictionary, so it is broadcast only if it is small enough.
    """
    level_counts_df = (
        train_df.unpivot([], list(features), "feature", "level")
        .groupBy("feature", "level")
        .agg(F.count("*").alias("train_rows"))
    )
    is_frequent = F.col("train_rows") >= min_rows
    level_rank = F.row_number().over(Window.partitionBy("feature").orderBy("level"))
    frequent_df = level_counts_df.where(is_frequent).withColumns(
        {"kind": F.lit("frequent"), "slot": level_rank - 1}
    )
    rare_slots_df = level_counts_df.groupBy("feature").agg(
        F.count_if(is_frequent).cast("int").alias("slot")
    )
    rare_df = lookup(
        level_counts_df.where(~is_frequent).withColumn("kind", F.lit("rare")),
        rare_slots_df,
        ["feature"],
    )
    return materialize_to_parquet(union_by_name([frequent_df, rare_df]))


def encode_levels(
    df: DataFrame, vocabulary_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per order and feature with its level's one-hot slot, which is null for unseen levels."""
    levels_df = df.unpivot(["order_id", "split"], list(features), "feature", "level")
    return levels_df.join(vocabulary_df, ["feature", "level"], "left").select(
        "order_id",
        "feature",
        "level",
        "split",
        null_as_zero("train_rows").alias("train_rows"),
        F.coalesce("kind", F.lit("unseen")).alias("kind"),
        "slot",
    )


def slot_column(feature: str) -> str:
    return f"{feature}_slot"


@dataclass(frozen=True)
class Encoder:
    """Fitted preprocessing. ``widths`` holds the one-hot vector size of each categorical feature."""

    scaling: ScalingStats
    vocabulary: DataFrame
    widths: dict[str, int]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> Encoder:
        vocabulary_df = fit_vocabulary(train_df, categorical_cols)
        widths = dict(vocabulary_df.groupBy("feature").agg(F.max("slot") + 1).collect())
        return cls(
            ScalingStats.fit(train_df, numeric_cols),
            vocabulary_df,
            {name: widths[name] for name in categorical_cols},
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add each categorical feature's slot, which is null for a level unseen in training."""
        for feature in self.widths:
            levels_df = self.vocabulary.where(F.col("feature") == feature).select(
                "level", "slot"
            )
            df = df.join(levels_df.toDF(feature, slot_column(feature)), feature, "left")
        return df

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector: standardised numeric features, then each one-hot encoded categorical feature."""
        scaled_cols = {
            f"{name}_scaled": column for name, column in self.scaling.columns().items()
        }
        # Map unseen levels to an extra last slot, which the one-hot encoder drops.
        index_cols = [
            F.coalesce(slot_column(name), F.lit(width)).alias(
                f"{name}_index",
                metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}},
            )
            for name, width in self.widths.items()
        ]
        indexed_df = (
            self.with_slots(df).withColumns(scaled_cols).select("*", *index_cols)
        )
        indicator_cols = [f"{name}_indicators" for name in self.widths]
        one_hot_encoder = OneHotEncoder(
            inputCols=[f"{name}_index" for name in self.widths],
            outputCols=indicator_cols,
        )
        assembler = VectorAssembler(
            inputCols=[*scaled_cols, *indicator_cols], outputCol="features"
        )
        return assembler.transform(
            one_hot_encoder.fit(indexed_df).transform(indexed_df)
        ).select(*df.columns, "features")

    def by_feature(self, values: Sequence[float]) -> dict[str, list[float]]:
        """Split values aligned with the feature vector into one slice per feature."""
        widths = dict.fromkeys(self.scaling.means, 1) | self.widths
        value_iter = iter(values)
        return {
            name: [float(next(value_iter)) for _ in range(width)]
            for name, width in widths.items()
        }

    def save(self, folder: Folder) -> None:
        self.vocabulary.write.parquet(folder.path("vocabulary"))
        folder.create_text(
            "encoder.json",
            json.dumps({"scaling": asdict(self.scaling), "widths": self.widths}),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: Folder) -> Encoder:
        metadata = json.loads(folder.read_text("encoder.json"))
        return cls(
            ScalingStats(**metadata["scaling"]),
            spark.read.parquet(folder.path("vocabulary")),
            metadata["widths"],
        )
