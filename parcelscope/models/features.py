"""The fourteen features of the low-review models. They are available only after an order is delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.measures import cast_money_to_double, safe_divide
from parcelscope.functions.orders import UNKNOWN, is_reviewed

# Model inputs, named as in the published feature importance report.
NUMERIC_FEATURES = (
    "delivery_days",
    "delay_days",
    "promised_days",
    "items_count",
    "sellers_count",
    "item_revenue",
    "freight_revenue",
    "freight_ratio",
    "payment_value",
    "payment_installments",
)
CATEGORICAL_FEATURES = (
    "customer_state",
    "seller_state",
    "same_state",
    "primary_category",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES


def route_label() -> Column:
    """Convert the mart's ``same_state`` flag to a categorical value."""
    flag = F.col("same_state")
    return (
        F.when(flag == 1, "same_state")
        .when(flag == 0, "cross_state")
        .otherwise(UNKNOWN)
    )


def order_features(mart_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the features and ``extra_cols`` of delivered orders. Rows with missing features are dropped, not imputed."""
    derived_cols = {
        "freight_ratio": safe_divide("freight_revenue", "item_revenue"),
        "same_state": route_label(),
    }
    orders_df = cast_money_to_double(mart_df.where("delivered_flag")).withColumns(
        derived_cols
    )
    return orders_df.select("order_id", *FEATURES, *extra_cols).dropna(
        subset=list(FEATURES)
    )


def model_frame(mart_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the features of reviewed orders, with ``label`` 1 for a low review."""
    return order_features(
        mart_df.where(is_reviewed()),
        F.col("low_review_flag").cast("int").alias("label"),
        *extra_cols,
    )
