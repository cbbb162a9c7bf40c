"""Names and schemas of the marketplace tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

TIME = "timestamp_ntz"
MONEY = "decimal(12,2)"


@dataclass(frozen=True)
class TableSpec:
    """A table's storage name, ordered column types, and optional columns that an export may omit."""

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


ORDERS = TableSpec(
    "market_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
)
ITEMS = TableSpec(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    optional=("shipping_limit_date",),
)
PAYMENTS = TableSpec(
    "order_payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY,
    },
    optional=("payment_sequential",),
)
REVIEWS = TableSpec(
    "order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_message": "string",
        "review_answer_timestamp": TIME,
    },
    optional=("review_comment_message", "review_answer_timestamp"),
)
CUSTOMERS = TableSpec(
    "market_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
)
PRODUCTS = TableSpec(
    "market_products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "int",
    },
    optional=("product_weight_g",),
)
SELLERS = TableSpec(
    "market_sellers",
    {"seller_id": "string", "seller_city": "string", "seller_state": "string"},
    optional=("seller_city",),
)
TRANSLATION = TableSpec(
    "category_translation",
    {"product_category_name": "string", "product_category_name_english": "string"},
)
UPDATES = TableSpec(
    "order_updates", {"update_id": "bigint", "updated_at": TIME, **ORDERS.types}
)
SCORES = TableSpec(
    "risk_scores",
    {
        "order_id": "string",
        "model": "string",
        "scored_at": TIME,
        "probability": "double",
    },
)
UPLOADS = TableSpec(
    "raw_files",
    {
        "file_id": "bigint",
        "drop_id": "bigint",
        "table_name": "string",
        "content": "string",
    },
)

# The eight tables of a marketplace export, keyed by role.
CORE_TABLES = {
    "orders": ORDERS,
    "items": ITEMS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "translation": TRANSLATION,
}
ALL_TABLES = {**CORE_TABLES, "updates": UPDATES, "scores": SCORES, "uploads": UPLOADS}
