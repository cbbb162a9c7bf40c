"""Predict late-delivery risk and a conservative delivery estimate at checkout.

Both models train on orders purchased and delivered before a cutoff, and score orders purchased
at or after it, using only features available at purchase time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.measures import as_column, null_as_zero
from parcelscope.functions.orders import (
    DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    CARRIER_HANDOVER_COL,
    PURCHASE_COL,
    UNKNOWN,
    is_delivered,
)
from parcelscope.functions.times import date_of, days_between, timestamp_ntz_literal
from parcelscope.marts.items import order_sellers, with_seller_state
from parcelscope.marts.orders import ColumnGroup, order_mart
from parcelscope.marts.rollups import aggregate_per_order
from parcelscope.models.encoding import Encoder
from parcelscope.models.logistic import LogisticModel
from parcelscope.models.training import TrainingSet
from parcelscope.operators.joins import lookup
from parcelscope.operators.ordering import summarise_with_quantiles
from parcelscope.sources.scratch import checkpoint
from parcelscope.sources.tables import Tables

PROMISE_QUANTILE = 0.9
# Prior weight, in orders, for shrinking a seller's handling time towards the global mean.
SELLER_PRIOR_ORDERS = 3.0

NUMERIC_FEATURES = ("seller_handling", "log_sellers", "log_weight")
CATEGORICAL_FEATURES = ("destination", "origin", "season")


def _log_scale(amount: Column | str) -> Column:
    """Apply ``log1p`` to compress long tails, treating negative and null values as 0."""
    return F.log1p(F.greatest(as_column(amount), F.lit(0)))


def build_checkout_features(tables: Tables, cutoff: datetime) -> DataFrame:
    """Build checkout features for delivered orders. ``past`` flags the training rows."""
    is_before_cutoff = F.greatest(PURCHASE_COL, DELIVERY_COL) < timestamp_ntz_literal(
        cutoff
    )
    orders = (
        tables.orders.where(is_delivered())
        .dropna(subset=[PURCHASE_COL, DELIVERY_COL])
        .where(
            is_before_cutoff | (F.col(PURCHASE_COL) >= timestamp_ntz_literal(cutoff))
        )
        .withColumn("past", is_before_cutoff)
    )
    order_products = tables.items.select("order_id", "product_id").distinct()
    weights = aggregate_per_order(
        order_products.join(tables.products, "product_id"),
        weight=F.max("product_weight_g"),
    )
    customer_state = F.col("customer_state")
    first_state = F.col("first_state")
    last_state = F.col("last_state")
    origin_state = F.when(first_state == customer_state, last_state).otherwise(
        first_state
    )

    def to_state_feature(state: Column) -> Column:
        return F.when(origin_state == customer_state, "local").otherwise(
            F.coalesce(state, F.lit(UNKNOWN))
        )

    return checkpoint(
        order_mart(tables.replace(orders=orders), ColumnGroup.CUSTOMER)
        .join(_build_seller_features(tables, orders), "order_id", "left")
        .join(weights, "order_id", "left")
        .select(
            "order_id",
            "past",
            "delivery_days",
            "promised_days",
            F.col("late_flag").cast("int").alias("label"),
            null_as_zero("seller_handling").alias("seller_handling"),
            _log_scale(F.col("sellers") - 1).alias("log_sellers"),
            _log_scale(F.col("weight") / 1000).alias("log_weight"),
            to_state_feature(customer_state).alias("destination"),
            to_state_feature(origin_state).alias("origin"),
            F.month(date_of(PURCHASE_COL)).cast("string").alias("season"),
        )
    )


def _build_seller_features(tables: Tables, orders: DataFrame) -> DataFrame:
    """Return each order's seller count, seller states and slowest seller's log handling time relative to the mean.

    Each training order is excluded from its own sellers' history (leave-one-out) to prevent target leakage.
    """
    is_observed = F.col("past") & F.col(CARRIER_HANDOVER_COL).between(
        F.col(PURCHASE_COL), F.col(DELIVERY_COL)
    )
    log_handling = F.when(
        is_observed, _log_scale(days_between(PURCHASE_COL, CARRIER_HANDOVER_COL))
    ).cast("decimal(18,9)")
    handling_times = orders.select("order_id", log_handling.alias("handling"))
    sales = checkpoint(
        lookup(order_sellers(tables.items), handling_times, ["order_id"], "inner")
    )
    sales = sales.withColumn(
        "excess", F.col("handling") - sales.agg(F.avg("handling")).first()[0]
    )
    history = sales.groupBy("seller_id").agg(
        F.sum("excess").alias("all_excess"), F.count("excess").alias("known")
    )
    num_other_orders = F.col("known") - F.col("excess").isNotNull().cast("int")
    smoothed_excess = (null_as_zero("all_excess") - null_as_zero("excess")) / (
        num_other_orders + SELLER_PRIOR_ORDERS
    )
    return aggregate_per_order(
        lookup(sales, with_seller_state(history, tables), ["seller_id"]),
        seller_handling=F.max(smoothed_excess),
        sellers=F.count("*"),
        first_state=F.min("seller_state"),
        last_state=F.max("seller_state"),
    )


def predict_late_risk(tables: Tables, cutoff: datetime) -> DataFrame:
    """Predict the probability that each post-cutoff order misses its estimated delivery date.

    Classes are unweighted to keep the probabilities calibrated. Orders without an estimate are excluded
    from training, scoring and seller history.
    """
    filtered_tables = tables.replace(
        orders=tables.orders.where(F.col(ESTIMATED_DELIVERY_COL).isNotNull())
    )
    orders = build_checkout_features(filtered_tables, cutoff).withColumn(
        "log_promise", _log_scale("promised_days")
    )
    numeric_cols = (*NUMERIC_FEATURES, "log_promise")
    model = LogisticModel.fit(
        TrainingSet.of(
            orders.where("past"), numeric_cols, CATEGORICAL_FEATURES, balanced=False
        )
    )
    return model.score(orders.where(~F.col("past"))).select(
        "order_id", "label", "probability"
    )


def predict_delivery_promises(
    features_df: DataFrame, quantile: float = PROMISE_QUANTILE
) -> DataFrame:
    """Predict the given quantile of delivery time, in days, for each post-cutoff order.

    The spread of delivery times is proportional to their duration, so a ridge regression is fitted on
    the log scale. The quantile of its training residuals is added as a safety margin.
    """
    train_df = features_df.where("past").withColumn(
        "label", _log_scale("delivery_days")
    )
    num_rows = train_df.count()
    if num_rows == 0:
        raise ValueError(
            "There are no training orders: none was purchased and delivered before the cutoff"
        )
    encoder = Encoder.fit(train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    encoded_df = encoder.with_vector(train_df)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    # MLlib rejects regularization when the label is constant.
    model = LinearRegression(
        regParam=1 / num_rows if min_label < max_label else 0.0, standardization=False
    ).fit(encoded_df)
    residuals = model.transform(encoded_df).select(
        (F.col("label") - F.col("prediction")).alias("error")
    )
    [margin] = summarise_with_quantiles(
        residuals, [], "error", {"margin": quantile}
    ).first()
    predictions = model.transform(
        encoder.with_vector(features_df.where(~F.col("past")))
    )
    return predictions.select(
        "order_id",
        "delivery_days",
        F.expm1(F.col("prediction") + margin).alias("suggested_days"),
    )
