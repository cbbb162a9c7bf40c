"""Business rules that define delivered, late, open and low-review orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.measures import as_column, null_as_false
from parcelscope.functions.times import days_between

PURCHASE_COL = "order_purchase_timestamp"
APPROVAL_COL = "order_approved_at"
CARRIER_HANDOVER_COL = "order_delivered_carrier_date"
DELIVERY_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

UNKNOWN = "unknown"
OPEN_STATUSES = ("created", "approved", "shipped")
LOW_REVIEW_SCORE = 2
SLOW_DELIVERY_DAYS = 15


def is_delivered() -> Column:
    return F.col("order_status").eqNullSafe("delivered")


def is_after_estimate() -> Column:
    """Compare full timestamps, so a 06:00 delivery on the estimated date is after a midnight estimate."""
    return null_as_false(F.col(DELIVERY_COL) > F.col(ESTIMATED_DELIVERY_COL))


def is_late() -> Column:
    """Return whether the order was delivered after the estimate. False if either timestamp is null."""
    return is_delivered() & is_after_estimate()


def is_open() -> Column:
    """Return whether the order has an open status and no delivery timestamp."""
    return F.col("order_status").isin(*OPEN_STATUSES) & F.col(DELIVERY_COL).isNull()


def is_low_review(score: Column | str = "review_score") -> Column:
    return null_as_false(as_column(score) <= LOW_REVIEW_SCORE)


def low_review_if_scored() -> Column:
    """Return the low-review flag, or null for orders without a review score so that rates exclude them."""
    return F.col("review_score") <= LOW_REVIEW_SCORE


def is_reviewed() -> Column:
    """Return whether the order is delivered and has a review score. All review analyses use this population."""
    return F.col("delivered_flag") & F.col("review_score").isNotNull()


def delivery_days() -> Column:
    return days_between(PURCHASE_COL, DELIVERY_COL)


def delay_days() -> Column:
    """Return the days from estimated to actual delivery, negative for an early delivery."""
    return days_between(ESTIMATED_DELIVERY_COL, DELIVERY_COL)


def promised_days() -> Column:
    return days_between(PURCHASE_COL, ESTIMATED_DELIVERY_COL)


def experience_segment() -> Column:
    """Classify orders as late, slow or expected, regardless of status. A null delivery time counts as expected."""
    return (
        F.when(is_after_estimate(), "late")
        .when(delivery_days() > SLOW_DELIVERY_DAYS, "slow_on_time")
        .otherwise("fast_or_expected")
    )
