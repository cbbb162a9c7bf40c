"""Builders for small marketplace test datasets. All orders, people and comments are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelscope.sources.schemas import ALL_TABLES, MONEY, TIME

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(12, 2),
}

Rows = Sequence[Sequence]


def create_dataframe(spark: SparkSession, rows: Rows, ddl: str) -> DataFrame:
    """Create a JVM-backed DataFrame, so that reading it starts no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write a table's rows to one Parquet file. Timestamps may be given as strings and amounts as numbers."""

    def coerce_value(value, data_type: str):
        if data_type == TIME and isinstance(value, str):
            return datetime.fromisoformat(value)
        return (
            Decimal(str(value)) if data_type == MONEY and value is not None else value
        )

    column_types = ALL_TABLES[table_name].types.items()
    columns = {
        name: pa.array(
            [coerce_value(row[i], data_type) for row in rows], ARROW_TYPES[data_type]
        )
        for i, (name, data_type) in enumerate(column_types)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{ALL_TABLES[table_name].name}.parquet"
        ).to_pylist()
    ]


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write the given tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name, spec in ALL_TABLES.items():
        write_rows(
            folder / f"{spec.name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_order(
    order_id,
    status="delivered",
    purchase=None,
    delivery=None,
    estimated_delivery=None,
    customer_id="c1",
) -> tuple:
    return (
        order_id,
        customer_id,
        status,
        purchase,
        None,
        None,
        delivery,
        estimated_delivery,
    )


def six_orders() -> dict[str, Rows]:
    """Return a dataset small enough to verify by hand, with each order covering a different scenario."""
    return {
        "orders": [
            make_order(
                "o1", "delivered", "2018-01-01", "2018-01-06 12:00", "2018-01-11", "c1"
            ),
            make_order(
                "o2", "delivered", "2018-01-10", "2018-01-20 06:00", "2018-01-20", "c2"
            ),
            make_order(
                "o3", "delivered", "2018-02-01", "2018-02-21", "2018-02-21", "c3"
            ),
            make_order("o4", "delivered", "2018-02-05", None, "2018-02-15", "c1"),
            make_order("o5", "canceled", "2018-02-07", None, "2018-02-17", "c2"),
            make_order("o6", "shipped", "2018-03-01", "2018-03-13", "2018-03-11", "c9"),
        ],
        "items": [
            ("o1", 1, "p1", "s1", None, 100, 10),
            ("o2", 1, "p2", "s1", None, 40, 8),
            ("o2", 2, "p1", "s2", None, 60, 12),
            ("o3", 1, "p3", "s3", None, 0, 5),
            ("o4", 1, "p9", "s2", None, 30, 3),
            ("o6", 1, "p1", "s1", None, 20, 2),
        ],
        "payments": [
            ("o1", 1, "card", 2, 110),
            ("o2", 1, "coupon", 1, 20),
            ("o2", 2, "card", 3, 100),
            ("o3", 1, "bank_slip", 1, 5),
            ("o6", 1, None, 1, 22),
        ],
        "reviews": [
            ("r1", "o1", 5, None, None),
            ("r2", "o2", 1, None, None),
            ("r3", "o2", 3, None, None),
            ("r4", "o3", 2, None, None),
            ("r5", "o3", 3, None, None),
            ("r6", "o4", 4, None, None),
        ],
        "products": [("p1", "livros", None), ("p2", "jogos", None), ("p3", None, None)],
        "customers": [
            ("c1", "u1", "alpha", "SP"),
            ("c2", "u1", "beta", "RJ"),
            ("c3", "u2", "gamma", "MG"),
        ],
        "sellers": [("s1", None, "SP"), ("s2", None, "RJ"), ("s3", None, None)],
        "translation": [("livros", "books")],
    }


def generate_edge_case_tables(seed: int = 7, num_orders: int = 900) -> dict[str, Rows]:
    """Generate random tables with nulls, ties, duplicates, orphaned and skewed keys, and special characters."""
    rng = random.Random(seed)
    states = ["SP", "sp", "SP ", "", "unknown", "Ω", "😀"]
    categories = [
        "a,b",
        'say "x"',
        " padded ",
        "two\r\nlines",
        "NA",
        "",
        "unknown",
        "\uffee",
        "😀",
        "back\\",
    ]
    statuses = ["delivered"] * 14 + [
        "Delivered",
        "delivered ",
        "shipped",
        "approved",
        "created",
        "canceled",
    ]

    def maybe_null(value, null_rate=0.04):
        return None if rng.random() < null_rate else value

    def random_key(prefix: str, num_keys: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(num_keys + num_keys // 20 + 1)}"

    def random_timestamp(first_day: int = 0, last_day: int = 60) -> datetime:
        time_of_day = rng.choice(
            [
                timedelta(0),
                timedelta(0),
                timedelta(minutes=30),
                timedelta(hours=23, microseconds=1),
            ]
        )
        return (
            datetime(2018, 10, 20)
            + timedelta(days=rng.randint(first_day, last_day))
            + time_of_day
        )

    def random_amount() -> Decimal | None:
        return maybe_null(
            Decimal(rng.choice([0, 1000, 1000, -250, rng.randrange(50_000)])) / 100
        )

    def random_order(order_id: str, status_choices: Sequence[str]) -> tuple:
        day = rng.choice([0, 10, 15, 100, 195, 400])
        processing_times = [
            random_timestamp(day, day + 2),
            random_timestamp(day + 1, day + 3),
            random_timestamp(day + 2, day + 6),
        ]
        delivery_times = [
            maybe_null(random_timestamp(day, day + 25), 0.15),
            maybe_null(random_timestamp(day + 1, day + 30)),
        ]
        return (
            order_id,
            maybe_null(random_key("c", 400)),
            maybe_null(rng.choice(status_choices)),
            *map(maybe_null, processing_times),
            *delivery_times,
        )

    def with_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 10)

    def random_item() -> tuple:
        keys = (
            maybe_null(random_key("o", num_orders)),
            maybe_null(rng.randint(1, 3)),
            maybe_null(random_key("p", 60)),
            maybe_null(random_key("s", 500)),
        )
        return (
            *keys,
            maybe_null(random_timestamp(0, 20)),
            random_amount(),
            random_amount(),
        )

    def random_payment() -> tuple:
        payment_type = maybe_null(rng.choice(["card", "Card", "coupon", "", "NA"]))
        return (
            maybe_null(random_key("o", num_orders)),
            1,
            payment_type,
            maybe_null(rng.randint(0, 4)),
            random_amount(),
        )

    def random_review() -> tuple:
        comment = rng.choice(
            [None, "", "NA", 'odd "quote", \\ and\nbreak', "lone\rreturn"]
        )
        return (
            maybe_null(random_key("r", 900)),
            maybe_null(random_key("o", num_orders)),
            maybe_null(rng.randint(0, 5)),
            comment,
            maybe_null(random_timestamp(0, 130)),
        )

    def random_score(model: str, sample_score) -> tuple:
        return (
            random_key("o", num_orders),
            model,
            maybe_null(random_timestamp(8, 16)),
            maybe_null(rng.choice([sample_score()] * 20 + [-1.0, 99.0, math.nan])),
        )

    scorers = {
        "fine": rng.random,
        "tenths": lambda: rng.randint(0, 10) / 10,
        "flat": lambda: 0.5,
    }
    update_statuses = ["created", "created", "shipped", "delivered"]
    return {
        "orders": [random_order(f"o{i}", statuses) for i in range(num_orders)]
        + [
            make_order(
                "delivered before all purchases",
                "delivered",
                "2018-11-01",
                "2018-01-01",
                "2017-12-01",
            )
        ],
        "items": with_duplicates([random_item() for _ in range(num_orders * 3)]),
        "payments": with_duplicates([random_payment() for _ in range(num_orders * 3)]),
        "reviews": with_duplicates([random_review() for _ in range(num_orders * 2)]),
        "customers": [
            (
                f"c{i}",
                maybe_null(random_key("u", 300)),
                maybe_null("São"),
                maybe_null(rng.choice(states)),
            )
            for i in range(400)
        ],
        "products": [
            (
                f"p{i}",
                maybe_null(rng.choice(categories)),
                maybe_null(rng.randrange(9000)),
            )
            for i in range(60)
        ],
        "sellers": [
            (f"s{i}", None, maybe_null(rng.choice(states))) for i in range(500)
        ],
        "translation": [
            ("a,b", "same"),
            ("NA", "same"),
            ("😀", None),
            ("unused", "never"),
        ],
        "updates": with_duplicates(
            [
                (
                    i,
                    random_timestamp(10, 25),
                    *random_order(random_key("o", num_orders), update_statuses),
                )
                for i in range(num_orders)
            ]
        ),
        "scores": with_duplicates(
            [random_score(*scorer) for scorer in scorers.items() for _ in range(400)]
        )
        + [("o1", "once", None, 0.25)],
    }
