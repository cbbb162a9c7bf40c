"""Reports on unique customers. Each can have multiple customer records and a very large number of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.measures import money_total, safe_divide
from parcelscope.functions.orders import DELIVERY_COL, PURCHASE_COL, is_low_review
from parcelscope.functions.times import date_of, days_between, month_of
from parcelscope.marts.rollups import review_rollup
from parcelscope.operators.joins import lookup

REPURCHASE_DAYS = 180

# Dashboard filter dimensions and the bit each sets in the ``rolled_up`` grouping ID when it is rolled up.
CUBE_DIMENSIONS = {"purchase_month": 4, "customer_state": 2, "primary_category": 1}

CUSTOMER_KEY = "customer_unique_id"


def dashboard_cube(mart: DataFrame) -> DataFrame:
    """Aggregate delivered orders over every grouping set of month, state and category.

    ``cube`` with a distinct count would shuffle every order eight times. Instead, only a customer's first occurrence
    in each group is counted. This makes the counts additive, so only pre-aggregated rows are expanded eightfold.
    """
    aggregates = {
        "orders": F.count("*"),
        "revenue": F.sum("total_gmv"),
        "late": F.count_if("late_flag"),
        "scored": F.count("review_score"),
        "low": F.count_if("low_review_flag"),
        "timed": F.count("delivery_days"),
        "days": F.sum("delivery_days"),
    }
    customer_totals = (
        mart.where("delivered_flag")
        .groupBy(CUSTOMER_KEY, *CUBE_DIMENSIONS)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in CUBE_DIMENSIONS.items()
    }
    first_flags = {
        f"first_{grouping_id}": is_first
        for grouping_id, is_first in sorted(_first_occurrence_flags().items())
    }
    return (
        customer_totals.withColumns(first_flags)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.array(*map(F.count_if, first_flags)).alias("people"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
        .select(
            *CUBE_DIMENSIONS,
            *aggregates,
            F.posexplode("people").alias("rolled_up", "customers"),
        )
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("customers").alias("customers"),
            money_total("revenue").alias("revenue"),
            safe_divide(F.sum("late"), F.sum("orders")).alias("delay_rate"),
            safe_divide(F.sum("low"), F.sum("scored")).alias("low_review_rate"),
            safe_divide(F.sum("days"), F.sum("timed")).alias("avg_delivery_days"),
        )
    )


def _first_occurrence_flags() -> dict[int, Column]:
    """Map each ``rolled_up`` grouping ID to a flag marking a customer's first row in each of its groups.

    Every subset of the three dimensions is a prefix of one of their three rotations, so three sorts cover all eight
    grouping sets. The size of a customer's window partition is bounded by the number of cube cells.
    """
    dimensions = list(CUBE_DIMENSIONS)
    first_flags = {}
    for offset in range(len(dimensions)):
        sort_cols = dimensions[offset:] + dimensions[:offset]
        customer_window = Window.partitionBy(CUSTOMER_KEY).orderBy(*sort_cols)
        grouping_id, is_first = (
            sum(CUBE_DIMENSIONS.values()),
            F.lag(CUSTOMER_KEY).over(customer_window).isNull(),
        )
        first_flags.setdefault(grouping_id, is_first)
        for dimension in sort_cols:
            grouping_id -= CUBE_DIMENSIONS[dimension]
            is_first = is_first | ~F.col(dimension).eqNullSafe(
                F.lag(dimension).over(customer_window)
            )
            first_flags.setdefault(grouping_id, is_first)
    return {
        grouping_id: is_first & F.col(CUSTOMER_KEY).isNotNull()
        for grouping_id, is_first in first_flags.items()
    }


def customer_cohort_retention(mart: DataFrame) -> DataFrame:
    """Compute monthly retention from delivered orders, with cohorts defined by first purchase month."""
    active_months = (
        mart.where("delivered_flag")
        .dropna(subset=[CUSTOMER_KEY, PURCHASE_COL])
        .groupBy(CUSTOMER_KEY, F.trunc(date_of(PURCHASE_COL), "month").alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("total_gmv").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy(CUSTOMER_KEY)))
    )
    cohort_totals = active_months.groupBy("cohort", "month").agg(
        F.count("*").alias("people"),
        F.sum("orders").alias("orders"),
        money_total("revenue").alias("revenue"),
    )
    cohort_size = F.first("people").over(Window.partitionBy("cohort").orderBy("month"))
    return cohort_totals.select(
        month_of("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "people",
        "orders",
        "revenue",
        (F.col("people") / cohort_size).alias("retention"),
    )


def repurchase_after_experience(
    mart: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    window_days: int = REPURCHASE_DAYS,
) -> DataFrame:
    """Compute the repurchase rate within ``window_days`` of the first order's delivery, by lateness and review band.

    Customers whose first delivery is too recent for a full observation window are excluded.
    """
    purchases = mart.dropna(subset=[CUSTOMER_KEY, PURCHASE_COL])
    first_order_expr = F.min(
        F.struct(PURCHASE_COL, "order_id", DELIVERY_COL, "delivered_flag", "late_flag")
    )
    latest_purchase = orders.agg(F.max(PURCHASE_COL)).scalar()
    first_orders = (
        purchases.groupBy(CUSTOMER_KEY)
        .agg(first_order_expr.alias("first"))
        .select(CUSTOMER_KEY, "first.*")
        .where(
            F.col("delivered_flag")
            & (days_between(DELIVERY_COL, latest_purchase) >= window_days)
        )
        .drop(PURCHASE_COL)
    )
    all_orders = purchases.select(
        CUSTOMER_KEY, PURCHASE_COL, F.col("order_id").alias("other_order")
    )
    days_since_delivery = days_between(DELIVERY_COL, PURCHASE_COL)
    is_repurchase = (
        (F.col("other_order") != F.col("order_id"))
        & (days_since_delivery > 0)
        & (days_since_delivery <= window_days)
    )
    customer_outcomes = (
        lookup(all_orders, first_orders, [CUSTOMER_KEY], "inner")
        .groupBy("order_id")
        .agg(
            F.max("late_flag").alias("late_flag"),
            F.max(is_repurchase).alias("returned"),
        )
    )
    review_band = (
        F.when(F.col("review_score").isNull(), "none")
        .when(is_low_review(), "low")
        .otherwise("other")
    )
    return (
        customer_outcomes.join(review_rollup(reviews), "order_id", "left")
        .groupBy("late_flag", review_band.alias("review_band"))
        .agg(
            F.count("*").alias("people"),
            F.count_if("returned").alias("returning_people"),
        )
        .withColumn("repurchase_rate", safe_divide("returning_people", "people"))
    )
