"""Data quality checks for source table issues that would otherwise silently distort the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.measures import cast_money_to_double, null_as_zero, total
from parcelscope.functions.orders import (
    APPROVAL_COL,
    DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    CARRIER_HANDOVER_COL,
    PURCHASE_COL,
    is_delivered,
)
from parcelscope.functions.times import days_between
from parcelscope.marts.rollups import aggregate_per_order
from parcelscope.operators.joins import union_by_name
from parcelscope.sources.schemas import CORE_TABLES
from parcelscope.sources.tables import Tables

# Child table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    "items": {"order_id": "orders", "product_id": "products", "seller_id": "sellers"},
    "payments": {"order_id": "orders"},
    "reviews": {"order_id": "orders"},
    "orders": {"customer_id": "customers"},
    "products": {"product_category_name": "translation"},
}
KEYED_TABLES = ("orders", "products")

# Each rule is violated when the first timestamp is earlier than the second.
SEQUENCE_RULES = {
    "approval_before_purchase": (APPROVAL_COL, PURCHASE_COL),
    "handover_before_approval": (CARRIER_HANDOVER_COL, APPROVAL_COL),
    "delivery_before_handover": (DELIVERY_COL, CARRIER_HANDOVER_COL),
    "delivery_before_purchase": (DELIVERY_COL, PURCHASE_COL),
    "estimate_before_purchase": (ESTIMATED_DELIVERY_COL, PURCHASE_COL),
}


def audit_referential_integrity(tables: Tables) -> DataFrame:
    """For each foreign key, count the rows that a join on it would drop or double-count."""
    audits = []
    for role, foreign_keys in FOREIGN_KEYS.items():
        child_df = tables[role]
        if role in KEYED_TABLES:
            distinct_rows = child_df.withColumn("copies", F.lit(1))
        else:
            distinct_rows = child_df.groupBy(child_df.columns).agg(
                F.count("*").alias("copies")
            )
        for key_col, parent_role in foreign_keys.items():
            label_cols = (
                F.lit(CORE_TABLES[role].name).alias("child_table"),
                F.lit(key_col).alias("key_column"),
            )
            audits.append(
                _audit_foreign_key(distinct_rows, tables[parent_role], key_col).select(
                    *label_cols, "*"
                )
            )
    return union_by_name(audits)


def _audit_foreign_key(
    distinct_rows: DataFrame, parent_df: DataFrame, key_col: str
) -> DataFrame:
    key_counts = distinct_rows.groupBy(key_col).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows")
    )
    joined_keys = key_counts.join(
        parent_df.select(key_col, F.lit(True).alias("in_parent")), key_col, "full"
    )
    is_orphan = F.col(key_col).isNotNull() & F.col("in_parent").isNull()
    return joined_keys.agg(
        total("rows").alias("child_rows"),
        total(F.when(F.col(key_col).isNull(), F.col("rows"))).alias("null_keys"),
        total(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.count_if(F.col("rows").isNull()).alias("unused_parents"),
        total(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def with_rule_violations(orders: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array of the order's timeline rule violations with the gap in days where applicable."""
    violations = [
        _rule_violation("no_purchase", F.col(PURCHASE_COL).isNull()),
        _rule_violation("no_estimate", F.col(ESTIMATED_DELIVERY_COL).isNull()),
        _rule_violation(
            "delivered_without_time", is_delivered() & F.col(DELIVERY_COL).isNull()
        ),
        _rule_violation(
            "time_without_delivered", ~is_delivered() & F.col(DELIVERY_COL).isNotNull()
        ),
        *(
            _rule_violation(
                rule_name,
                F.col(first_col) < F.col(second_col),
                days_between(first_col, second_col),
            )
            for rule_name, (first_col, second_col) in SEQUENCE_RULES.items()
        ),
    ]
    return orders.withColumn("broken_rules", F.array_compact(F.array(*violations)))


def _rule_violation(
    rule_name: str, condition: Column, gap_days: Column | None = None
) -> Column:
    return F.when(
        condition,
        F.struct(
            F.lit(rule_name).alias("rule"),
            F.lit(gap_days).cast("double").alias("gap_days"),
        ),
    )


def payment_reconciliation(tables: Tables) -> DataFrame:
    """Return orders whose payments differ from item prices plus freight, or that have no items or no payments."""
    entries = union_by_name(
        [
            tables.items.select(
                "order_id",
                (null_as_zero("price") + null_as_zero("freight_value")).alias("billed"),
            ),
            tables.payments.select(
                "order_id", null_as_zero("payment_value").alias("paid")
            ),
        ]
    )
    balances = aggregate_per_order(entries, billed=F.sum("billed"), paid=F.sum("paid"))
    orders = tables.orders.select(
        "order_id", "order_status", F.lit(True).alias("known")
    )
    difference = null_as_zero("paid") - null_as_zero("billed")
    finding = (
        F.when(F.col("billed").isNull(), "no_items")
        .when(F.col("paid").isNull(), "no_payments")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    findings = balances.join(orders, "order_id", "full").select(
        "order_id",
        F.col("known").isNotNull().alias("known_order"),
        "order_status",
        "billed",
        "paid",
        difference.alias("difference"),
        finding.alias("finding"),
    )
    return cast_money_to_double(findings.where(F.col("finding").isNotNull()))


def profile_columns(tables: Tables) -> DataFrame:
    """Return row, null and distinct counts and total text length for every column of the eight core tables."""
    return union_by_name(
        _profile_table(tables[role], spec.name) for role, spec in CORE_TABLES.items()
    )


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Profile a table by counting narrow (column, value) pairs, over twice as fast as a distinct count per column."""
    string_values = F.array(
        *(F.col(col_name).cast("string") for col_name in df.columns)
    )
    value_counts = (
        df.select(F.posexplode(string_values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )

    def build_column_profile(col_index: int, col_name: str, dtype: str) -> Column:
        row_count = F.when(F.col("place") == col_index, F.col("count"))
        value = F.col("value")
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(col_name).alias("column_name"),
            total(row_count).alias("row_count"),
            total(F.when(value.isNull(), row_count)).alias("null_count"),
            F.count(F.when(value.isNotNull(), row_count)).alias("distinct_count"),
            (
                total(row_count * F.length(value))
                if dtype == "string"
                else F.lit(None).cast("long")
            ).alias("text_length"),
        )

    profiles = F.array(
        *(
            build_column_profile(col_index, *field)
            for col_index, field in enumerate(df.dtypes)
        )
    )
    return value_counts.agg(profiles.alias("profiles")).select(F.inline("profiles"))
