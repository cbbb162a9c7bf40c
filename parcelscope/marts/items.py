"""Order items enriched with product category and seller state.

Spark broadcasts a dimension if its files are small and shuffles it otherwise. Only the dimension rows
for hot keys (the few best-selling products and sellers) are always broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.orders import UNKNOWN
from parcelscope.operators.hot_keys import find_frequent_keys, skewed_lookup_join
from parcelscope.sources.tables import Tables

LOCAL_CATEGORY_COL = "product_category_name"
CATEGORY = "product_category_name_english"

ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
)


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return each product with its English category, falling back to the local name and then ``unknown``."""
    return products.join(translation, LOCAL_CATEGORY_COL, "left").select(
        "product_id",
        LOCAL_CATEGORY_COL,
        F.coalesce(CATEGORY, LOCAL_CATEGORY_COL, F.lit(UNKNOWN)).alias(CATEGORY),
    )


def english_categories(tables: Tables) -> DataFrame:
    """Return a lookup table of product id to English category, for joining to items."""
    return product_categories(tables.products, tables.translation).drop(
        LOCAL_CATEGORY_COL
    )


def seller_states(tables: Tables) -> DataFrame:
    return tables.sellers.select("seller_id", "seller_state")


def with_seller_state(items: DataFrame, tables: Tables) -> DataFrame:
    return items.join(seller_states(tables), "seller_id", "left")


def build_item_facts(
    tables: Tables, hot_keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return one row per order item with its category and seller state. Supports streaming items.

    The category is null, not ``unknown``, for a product that is missing from the catalogue.

    ``hot_keys`` lists the skewed ``product_id`` and ``seller_id`` values whose items must be spread across tasks.
    They are detected by default for batch input. For a stream, pass the result of ``find_frequent_keys``
    on historical items.
    """
    dimensions = {
        "product_id": english_categories(tables),
        "seller_id": seller_states(tables),
    }
    facts = tables.items.select(*ITEM_COLUMNS)
    if hot_keys is None:
        hot_keys = (
            {} if facts.isStreaming else find_frequent_keys(facts, list(dimensions))
        )
    for join_key, dimension in dimensions.items():
        facts = skewed_lookup_join(
            facts, dimension, join_key, hot_keys.get(join_key, ())
        )
    return facts


def order_sellers(items: DataFrame) -> DataFrame:
    """Return the distinct ``(order_id, seller_id)`` pairs, excluding null keys."""
    has_keys = F.col("order_id").isNotNull() & F.col("seller_id").isNotNull()
    return items.where(has_keys).select("order_id", "seller_id").distinct()
