"""Score delivered orders for the risk of a low review as they arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelscope.functions.orders import DELIVERY_COL
from parcelscope.marts.orders import (
    ColumnGroup,
    combine_rollups,
    with_customer,
    with_measures,
)
from parcelscope.marts.rollups import review_rollup
from parcelscope.models.features import FEATURES, model_frame, order_features
from parcelscope.models.training import Classifier
from parcelscope.sources.scratch import materialize_to_parquet
from parcelscope.sources.tables import Tables
from parcelscope.streaming.job import StreamJob, build_append_sink


@dataclass(frozen=True)
class StaticFeatures:
    """Model features from tables other than orders, aggregated once and reused for training and every batch."""

    customers: DataFrame
    baskets: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> StaticFeatures:
        baskets = combine_rollups(tables, ColumnGroup.STANDARD & ~ColumnGroup.REVIEWS)
        feature_columns = [name for name in FEATURES if name in baskets.columns]
        return cls(
            tables.customers,
            materialize_to_parquet(baskets.select("order_id", *feature_columns)),
        )

    def joined_to(self, orders: DataFrame) -> DataFrame:
        return with_customer(orders, self.customers).join(self.baskets, "order_id")

    def training_frame(self, orders: DataFrame, reviews: DataFrame) -> DataFrame:
        return model_frame(
            with_measures(
                self.joined_to(orders).join(review_rollup(reviews), "order_id")
            )
        )


def risk_scores(
    orders: DataFrame, features: StaticFeatures, model: Classifier, folder: str
) -> StreamJob:
    """Build a job that scores each delivered order with complete features. Scoring does not require a review."""
    scored_df = model.score(
        order_features(with_measures(features.joined_to(orders)), DELIVERY_COL)
    )
    return build_append_sink(
        scored_df.select("order_id", DELIVERY_COL, "probability"), folder
    )
