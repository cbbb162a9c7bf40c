"""Reports on delivery performance by region and period, and its effect on reviews.

Window functions in this module run on daily or monthly aggregates, so partition sizes are bounded by
the date range regardless of order volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import orders as rules
from parcelscope.functions.measures import money_total, rate, safe_divide
from parcelscope.functions.orders import (
    APPROVAL_COL,
    DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    CARRIER_HANDOVER_COL,
    PURCHASE_COL,
)
from parcelscope.functions.times import (
    date_of,
    days_between,
    timestamp_ntz_literal,
    month_of,
)
from parcelscope.operators.ordering import summarise_with_quantiles

TRAILING_DAYS = 28
STAGES = {
    "approval": (PURCHASE_COL, APPROVAL_COL),
    "handling": (APPROVAL_COL, CARRIER_HANDOVER_COL),
    "transit": (CARRIER_HANDOVER_COL, DELIVERY_COL),
}


def delivery_by_state(basic_mart: DataFrame) -> DataFrame:
    """Return delivery time, delay rate and freight per customer state, sorted by descending order count."""
    return (
        basic_mart.where(rules.is_delivered() & F.col(DELIVERY_COL).isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("orders"),
            F.avg(rules.delivery_days()).alias("avg_delivery_days"),
            rate(rules.is_after_estimate()).alias("delay_rate"),
            F.avg("freight").alias("avg_freight"),
        )
        .orderBy(F.desc("orders"), "customer_state")
    )


def state_lane_performance(mart: DataFrame) -> DataFrame:
    """Compare promised and actual delivery days for each shipping lane (seller state to customer state)."""
    lane_cols = ["seller_state", "customer_state"]
    return summarise_with_quantiles(
        mart.where("delivered_flag").dropna(subset=[*lane_cols, "delivery_days"]),
        by=lane_cols,
        value="delivery_days",
        quantiles={"median_delivery_days": 0.5, "p90_delivery_days": 0.9},
        sums={"orders": F.lit(1)},
        means={
            "avg_promised_days": F.col("promised_days"),
            "avg_freight": F.col("freight_revenue"),
            "delay_rate": F.col("late_flag").cast("int"),
            "low_review_rate": rules.low_review_if_scored().cast("int"),
        },
    ).select(
        *lane_cols,
        "orders",
        "avg_promised_days",
        "avg_freight",
        "median_delivery_days",
        "p90_delivery_days",
        "delay_rate",
        "low_review_rate",
    )


def delivery_stage_durations(orders: DataFrame) -> DataFrame:
    """Summarise approval, handling and transit durations for delivered orders with chronological timestamps."""
    valid_orders = orders.where(rules.is_delivered())
    for start_col, end_col in STAGES.values():
        valid_orders = valid_orders.where(F.col(start_col) <= F.col(end_col))
    durations = valid_orders.select(
        month_of(PURCHASE_COL).alias("purchase_month"),
        rules.is_after_estimate().alias("late"),
        *(
            days_between(start_col, end_col).alias(stage)
            for stage, (start_col, end_col) in STAGES.items()
        ),
    )
    return summarise_with_quantiles(
        durations.unpivot(["purchase_month", "late"], list(STAGES), "stage", "days"),
        by=["purchase_month", "late", "stage"],
        value="days",
        quantiles={"median_days": 0.5},
        sums={"orders": F.lit(1)},
        means={"avg_days": F.col("days")},
    )


def delay_review_curve(mart: DataFrame) -> DataFrame:
    """Aggregate reviews by days of delay (rounded up), with the share of all low reviews at that delay or longer."""
    reviews_by_delay = (
        mart.where(rules.is_reviewed() & F.col("delay_days").isNotNull())
        .groupBy(F.ceil("delay_days").cast("int").alias("delay_day"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if("low_review_flag").alias("low_reviews"),
            rate("low_review_flag").alias("low_review_rate"),
            F.avg("review_score").alias("avg_review"),
        )
    )
    cumulative_low_reviews = F.sum("low_reviews").over(
        Window.orderBy(F.desc("delay_day"))
    )
    total_low_reviews = F.sum("low_reviews").over(Window.partitionBy())
    return reviews_by_delay.withColumn(
        "low_review_share_from_here",
        safe_divide(cumulative_low_reviews, total_low_reviews),
    )


def experience_segment_summary(mart: DataFrame) -> DataFrame:
    """Return monthly order share, product value and review metrics for late, slow and expected deliveries."""
    monthly_order_count = F.sum(F.count("*")).over(Window.partitionBy("purchase_month"))
    return (
        mart.where(F.col("delivered_flag") & F.col("purchase_month").isNotNull())
        .groupBy(
            "purchase_month",
            rules.experience_segment().alias("delivery_experience_segment"),
        )
        .agg(
            F.count("*").alias("orders"),
            (F.count("*") / monthly_order_count).alias("month_share"),
            money_total("item_revenue").alias("product_value"),
            F.avg("review_score").alias("avg_review"),
            rate(rules.low_review_if_scored()).alias("low_review_rate"),
        )
    )


def daily_deliveries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute totals per delivery date and customer state. Totals are additive across disjoint sets of orders."""
    return (
        orders.where(rules.is_delivered() & F.col(DELIVERY_COL).isNotNull())
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .groupBy(date_of(DELIVERY_COL).alias("delivery_date"), "customer_state")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(rules.is_after_estimate()).alias("late_deliveries"),
            F.count(PURCHASE_COL).alias("timed_deliveries"),
            F.sum(rules.delivery_days()).alias("delivery_days"),
        )
    )


def rolling_delay_rate(
    orders: DataFrame, customers: DataFrame, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute each customer state's rolling delay rate over ``window_days`` calendar days, on dates with a delivery."""
    trailing_window = (
        Window.partitionBy("customer_state")
        .orderBy(F.unix_date("delivery_date"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    rolling_deliveries = F.sum("deliveries").over(trailing_window)
    return daily_deliveries(orders, customers).select(
        "customer_state",
        "delivery_date",
        "deliveries",
        "late_deliveries",
        rolling_deliveries.alias(f"deliveries_{window_days}d"),
        (F.sum("late_deliveries").over(trailing_window) / rolling_deliveries).alias(
            f"delay_rate_{window_days}d"
        ),
    )


def daily_open_backlog(mart: DataFrame) -> DataFrame:
    """Return end-of-day open orders, overdue orders and open GMV for each date from the first purchase to the last.

    To avoid exploding an order into one row per open day, each order emits at most three deltas and
    the backlog is computed as their running total.
    """
    open_date = date_of(PURCHASE_COL)
    close_date = date_of(DELIVERY_COL)
    overdue_date = F.when(
        F.col(ESTIMATED_DELIVERY_COL).isNotNull(),
        F.greatest(open_date, date_of(ESTIMATED_DELIVERY_COL)),
    )
    ever_open = (close_date.isNull() | (close_date > open_date)).cast("int")
    ever_overdue = (
        overdue_date.isNotNull() & (close_date.isNull() | (close_date > overdue_date))
    ).cast("int")

    def build_delta(
        day: Column,
        open_delta: Column | int,
        overdue_delta: Column | int,
        is_purchase: bool = False,
    ) -> Column:
        fields = {
            "day": day,
            "open": open_delta,
            "overdue": overdue_delta,
            "purchase": is_purchase,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    deltas = F.array(
        build_delta(open_date, ever_open, 0, is_purchase=True),
        build_delta(overdue_date, 0, ever_overdue),
        build_delta(close_date, -ever_open, -ever_overdue),
    )
    daily_deltas = (
        mart.where(
            F.col(PURCHASE_COL).isNotNull()
            & (F.col(DELIVERY_COL).isNotNull() | rules.is_open())
        )
        .select(PURCHASE_COL, "total_gmv", F.inline(deltas))
        .where(F.col("day") >= open_date)
        .groupBy("day")
        .agg(
            F.sum("open").alias("open"),
            F.sum("overdue").alias("overdue"),
            F.sum(F.col("open") * F.col("total_gmv")).alias("gmv"),
            F.max(F.when(F.col("purchase"), F.col("day"))).alias("purchase_day"),
        )
    )

    day_window = Window.orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    valid_until = F.least(
        F.date_sub(F.lead("day").over(day_window), 1),
        F.max("purchase_day").over(unbounded_window),
    )
    backlog_intervals = daily_deltas.select(
        "day",
        valid_until.alias("until"),
        F.sum("open").over(day_window).alias("open_orders"),
        F.sum("overdue").over(day_window).alias("overdue_orders"),
        F.sum("gmv").over(day_window).cast("double").alias("open_gmv"),
    )
    return backlog_intervals.where(F.col("day") <= F.col("until")).select(
        F.explode(F.sequence("day", "until")).alias("backlog_date"),
        "open_orders",
        "overdue_orders",
        "open_gmv",
    )


def delivery_time_survival(mart: DataFrame, snapshot_time: datetime) -> DataFrame:
    """Estimate the share of orders delivered within N days (Kaplan-Meier), by purchase month and customer state.

    Orders still open at the snapshot are right-censored at the number of full days since purchase.
    Excluding them would bias recent months towards shorter delivery times.
    """
    snapshot_ts = timestamp_ntz_literal(snapshot_time)
    is_observed = (F.col(DELIVERY_COL) <= snapshot_ts).eqNullSafe(True)
    duration_days = (
        F.when(is_observed, F.ceil("delivery_days"))
        .otherwise(F.floor(days_between(PURCHASE_COL, snapshot_ts)))
        .cast("int")
    )
    is_valid_delivery = rules.is_delivered() & (F.col("delivery_days") >= 0)
    duration_counts = (
        mart.where(
            (F.col(PURCHASE_COL) <= snapshot_ts) & (is_valid_delivery | rules.is_open())
        )
        .groupBy("purchase_month", "customer_state", duration_days.alias("days"))
        .agg(F.count("*").alias("at_risk"), F.count_if(is_observed).alias("deliveries"))
    )
    cohort_window = Window.partitionBy("purchase_month", "customer_state")
    survival_probability = F.product(1 - F.col("deliveries") / F.col("at_risk")).over(
        cohort_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("at_risk").over(cohort_window.orderBy(F.desc("days")))
        )
        .where(F.col("deliveries") > 0)
        .withColumn("delivered_share", 1 - survival_probability)
    )
