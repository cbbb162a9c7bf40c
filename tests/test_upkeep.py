"""Tests for stored table maintenance with late updates, replayed batches and interrupted writes."""

import random

import pytest

from parcelscope.jobs import upkeep
from parcelscope.plans.catalog import load_sql_definitions
from parcelscope.sources.files import Folder
from parcelscope.sources.schemas import ORDERS, UPDATES
from parcelscope.sources.stored import StoredTable
from parcelscope.sources.tables import read_tables
from tests.building import (
    create_dataframe,
    make_order,
    read_rows,
    six_orders,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows

SCHEMA = "id string, month string, amount int"


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by="month")
    table.overwrite(
        create_dataframe(
            spark,
            [("a", "01", 1), ("b", "02", 2), ("c", None, 3), ("d", "x/y=z", 4)],
            SCHEMA,
        )
    )
    return table


def test_upsert_moves_rows_between_partitions_without_duplicates(
    spark, table, tmp_path
):
    unaffected_files = table.read(["02"]).inputFiles()
    rewritten_partitions = table.upsert(
        create_dataframe(
            spark, [("a", "03", 10), ("c", "03", 30), ("d", None, 40)], SCHEMA
        ),
        ["id"],
    )
    assert set(rewritten_partitions) == {"01", "03", "x/y=z", None}
    assert table.read(["02"]).inputFiles() == unaffected_files
    expected = [("a", "03", 10), ("b", "02", 2), ("c", "03", 30), ("d", None, 40)]
    assert_rows(StoredTable(spark, str(tmp_path)).read(), expected)


def test_upsert_handles_keys_exceeding_broadcast_threshold(spark, table, monkeypatch):
    monkeypatch.setattr("parcelscope.sources.stored.MAX_BROADCAST_BYTES", 0)
    table.upsert(create_dataframe(spark, [("a", "02", 10)], SCHEMA), ["id"])
    assert_rows(table.read(["01", "02"]), [("a", "02", 10), ("b", "02", 2)])


def test_uncommitted_write_is_not_visible_to_readers(
    spark, table, tmp_path, monkeypatch
):
    original_rows = table.read().collect()

    def fail_commit(*_):
        raise OSError("stopped before the commit")

    monkeypatch.setattr(Folder, "create_text", fail_commit)
    with pytest.raises(OSError):
        table.upsert(create_dataframe(spark, [("a", "01", 10)], SCHEMA), ["id"])
    assert_rows(StoredTable(spark, str(tmp_path)).read(), original_rows)


def test_upsert_skips_already_committed_batch(spark, table, tmp_path):
    updates_df = create_dataframe(spark, [("a", "02", 10)], SCHEMA)
    rewritten_partitions = table.upsert(updates_df, ["id"], batch_id=0)
    files = table.read().inputFiles()
    assert (
        StoredTable(spark, str(tmp_path)).upsert(updates_df, ["id"], batch_id=0)
        == rewritten_partitions
    )
    assert table.read().inputFiles() == files


def test_writer_cleans_up_only_its_own_files(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).overwrite(
        create_dataframe(spark, [("earlier run", "01", 0)], SCHEMA)
    )
    writer = StoredTable(spark, str(tmp_path))
    for amount in (1, 2, 3):
        writer.overwrite(create_dataframe(spark, [("this run", "01", amount)], SCHEMA))
    on_disk_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    assert sorted(row.amount for row in on_disk_df.collect()) == [0, 2, 3]
    assert sorted(
        row.amount for row in spark.read.parquet(*writer.superseded_folders()).collect()
    ) == [0, 2]


def test_upsert_orders_is_independent_of_batching_and_arrival_order(
    spark, awkward_dir, tmp_path
):
    updates = read_rows(awkward_dir, "updates")
    random.Random(1).shuffle(updates)
    orders_table = upkeep.get_monthly_table(spark, str(tmp_path))
    upkeep.load_orders(orders_table, read_tables(spark, awkward_dir).orders)
    for batch in (updates[300:], [], updates[:400], updates[300:]):
        upkeep.upsert_orders(orders_table, create_dataframe(spark, batch, UPDATES.ddl))
    actual_df = orders_table.read().select(*ORDERS.columns, "update_id", "updated_at")
    assert_matches_sql(actual_df, load_sql_definitions()["orders_upsert"], awkward_dir)


def test_refresh_mart_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    rows = six_orders()
    rows["items"].append(("new", 1, "p1", "s1", None, 7, 1))
    rows["reviews"] += [
        ("early", "new", 4, None, None),
        ("late", "o3", 1, None, "2023-01-02"),
    ]
    rows["updates"] = [
        (2, "2023-01-03", *make_order("o6", "canceled", "2018-04-01")),
        (3, "2023-01-02", *make_order("o6", "shipped", "2018-01-01")),
        (4, "2023-01-04", *make_order("new", "created", None)),
    ]
    tables = read_tables(spark, write_tables(tmp_path / "data", rows))
    mart = upkeep.get_monthly_table(spark, str(tmp_path / "mart"))
    upkeep.load_mart(
        mart, tables.replace(reviews=tables.reviews.where("review_id != 'late'"))
    )
    january_files = mart.read(["2018-01"]).inputFiles()

    for _ in range(2):
        upkeep.refresh_mart(
            mart, tables, tables.updates, tables.reviews.where("review_id = 'late'")
        )
        assert mart.read(["2018-01"]).inputFiles() == january_files
        assert_rows(
            mart.read().selectExpr(
                "order_id", "purchase_month", "double(total_gmv)", "review_score"
            ),
            [
                ("o1", "2018-01", 110.0, 5.0),
                ("o2", "2018-01", 120.0, 2.0),
                ("o3", "2018-02", 5.0, 2.0),
                ("o4", "2018-02", 33.0, 4.0),
                ("o5", "2018-02", 0.0, None),
                ("o6", "2018-04", 22.0, None),
                ("new", None, 8.0, 4.0),
            ],
        )
