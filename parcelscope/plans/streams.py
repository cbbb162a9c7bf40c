"""Queries that replay stored tables through a streaming job and return its persisted output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.orders import DELIVERY_COL
from parcelscope.functions.times import timestamp_ntz_literal
from parcelscope.models.logistic import LogisticModel
from parcelscope.models.training import TrainingSet
from parcelscope.plans.models import TRAINING_CUTOFF
from parcelscope.sources.scratch import checkpoint, create_scratch_folder
from parcelscope.sources.tables import read_tables
from parcelscope.streaming import orders, reviews, sales, scoring
from parcelscope.streaming.job import SMALL_STATE_PARTITIONS, StreamJob
from parcelscope.streaming.replay import replay_table


def _size_state_partitions(job: StreamJob, data_dir: str, *roles: str) -> StreamJob:
    """Use one state partition per scan task of the source tables, with a minimum of ``SMALL_STATE_PARTITIONS``."""
    num_scan_tasks = sum(
        read_tables(job.spark, data_dir)[role].rdd.getNumPartitions() for role in roles
    )
    return job.with_state_partitions(max(num_scan_tasks, SMALL_STATE_PARTITIONS))


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current status and lateness from the change feed."""
    job = orders.order_state(
        replay_table(spark, data_dir, "updates"), create_scratch_folder(spark, "state")
    )
    return _size_state_partitions(job, data_dir, "updates").catch_up()


def stream_monthly_orders_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report, updated incrementally from the change feed."""
    updates_stream = replay_table(spark, data_dir, "updates")
    tables = read_tables(spark, data_dir)
    job = orders.monthly_report(
        updates_stream, tables, create_scratch_folder(spark, "monthly")
    )
    return _size_state_partitions(job, data_dir, "orders", "updates").catch_up()


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undelivered orders in the change feed that are past their estimated delivery date."""
    job = orders.overdue_orders(
        replay_table(spark, data_dir, "updates"),
        create_scratch_folder(spark, "overdue"),
    )
    return _size_state_partitions(job, data_dir, "updates").catch_up()


def stream_daily_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late deliveries per day and customer state from the order stream."""
    orders_stream = replay_table(spark, data_dir, "orders")
    customers = read_tables(spark, data_dir).customers
    return sales.delivery_counts(
        orders_stream, customers, create_scratch_folder(spark, "deliveries")
    ).catch_up()


def stream_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per payment type from the payment stream."""
    payments_stream = replay_table(spark, data_dir, "payments")
    return sales.running_payment_totals(
        payments_stream, create_scratch_folder(spark, "payments")
    ).catch_up()


def stream_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the order item stream and write each item exactly once."""
    items_stream = replay_table(spark, data_dir, "items")
    tables = read_tables(spark, data_dir)
    return sales.enriched_items(
        items_stream, tables, create_scratch_folder(spark, "items")
    ).catch_up()


def stream_review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the review stream and return each order's review score."""
    job = reviews.order_scores(
        replay_table(spark, data_dir, "reviews"),
        create_scratch_folder(spark, "reviews"),
    )
    return _size_state_partitions(job, data_dir, "reviews").catch_up()


def stream_late_review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and review streams to alert on orders with both a late delivery and a low review."""
    orders_stream = replay_table(spark, data_dir, "orders")
    reviews_stream = replay_table(spark, data_dir, "reviews")
    job = reviews.late_review_alerts(
        orders_stream, reviews_stream, create_scratch_folder(spark, "alerts")
    )
    return _size_state_partitions(job, data_dir, "reviews").catch_up()


def stream_risk_scoring(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model on deliveries before the cutoff, then score the remaining deliveries as a stream."""
    tables = read_tables(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "scoring")
    is_before_cutoff = F.col(DELIVERY_COL) < timestamp_ntz_literal(cutoff)
    features = scoring.StaticFeatures.of(tables)
    training_df = checkpoint(
        features.training_frame(tables.orders.where(is_before_cutoff), tables.reviews)
    )
    LogisticModel.fit(TrainingSet.of(training_df)).save(spark, f"{scratch_dir}/model")
    model = LogisticModel.load(spark, f"{scratch_dir}/model")
    return scoring.risk_scores(
        replay_table(spark, data_dir, "orders").where(~is_before_cutoff),
        features,
        model,
        scratch_dir,
    ).catch_up()
