"""Test each shop upload's mart against a Python parser and the SQL definition. The malformed files are synthetic."""

import pytest

from parcelscope.functions.measures import cast_money_to_double
from parcelscope.jobs.shops import UNIQUE_KEYS, ShopTables, load_shop_uploads
from parcelscope.plans import intake
from parcelscope.plans.catalog import load_sql_definitions
from parcelscope.sources.csv_files import NULL_MARKERS
from parcelscope.sources.schemas import CORE_TABLES, UPLOADS
from tests.building import create_dataframe, read_rows, write_tables
from tests.comparing import assert_rows, connect_duckdb
from tests.test_csv import parse_value, parse_csv_records


def parse_valid_rows(
    table_name: str, header: list[str], records: list[list[str]]
) -> list[tuple]:
    spec = CORE_TABLES[table_name]
    valid_rows = []
    seen_keys = {None}
    for record in (record for record in records if len(record) == len(header)):
        raw_values = {name: record[header.index(name)] for name in spec.required}
        values = {
            name: parse_value(text, spec.types[name])
            for name, text in raw_values.items()
            if text not in NULL_MARKERS
        }
        key = (
            values.get(UNIQUE_KEYS[table_name])
            if table_name in UNIQUE_KEYS
            else len(valid_rows)
        )
        if None not in values.values() and key not in seen_keys:
            seen_keys.add(key)
            valid_rows.append(tuple(map(values.get, spec.columns)))
    return valid_rows


def build_marts_per_shop(uploads: list[tuple], folder) -> list[tuple]:
    files = {
        (drop_id, table_name): parse_csv_records(content)
        for _, drop_id, table_name, content in uploads
    }
    mart_rows = []
    for drop_id in {drop_id for drop_id, _ in files}:
        tables = {
            table_name: files.get((drop_id, table_name)) or [[]]
            for table_name in CORE_TABLES
        }
        if all(
            set(CORE_TABLES[table_name].required) <= set(records[0])
            for table_name, records in tables.items()
        ):
            rows_by_table = {
                table_name: parse_valid_rows(table_name, records[0], records[1:])
                for table_name, records in tables.items()
            }
            with connect_duckdb(
                write_tables(folder / str(drop_id), rows_by_table)
            ) as connection:
                mart_rows += [
                    (drop_id, *row)
                    for row in connection.sql(
                        load_sql_definitions()["order_mart"]
                    ).fetchall()
                ]
    return mart_rows


def make_uploads(drop_id: int, **csv_bodies: str) -> list[tuple]:
    return [
        (
            10 * drop_id + index,
            drop_id,
            table_name,
            f"{','.join(spec.required)}\n{csv_bodies.get(table_name, '')}",
        )
        for index, (table_name, spec) in enumerate(CORE_TABLES.items())
    ]


def test_sample_upload_marts_match_per_shop_reference(spark, medium_dir, tmp_path):
    expected = build_marts_per_shop(read_rows(medium_dir, "uploads"), tmp_path)
    assert expected
    assert_rows(intake.shop_uploads_mart(spark, medium_dir), expected)


def test_load_isolates_uploads_with_shared_ids_and_is_idempotent_after_failure(
    spark, tmp_path, monkeypatch
):
    orders_csv = "o:1,c,spoilt,never,,,,\no:1,c,delivered,2021-01-01,,,,\no:1,c,second,,,,,\nNA,c,keyless,,,,,\nshort"
    shared_csvs = {
        "orders": orders_csv,
        "items": "o:1,1,p,s,10,1\n" * 2,
        "products": "p,moveis",
    }
    uploads = [
        *make_uploads(
            1,
            **shared_csvs,
            translation="moveis,furniture",
            sellers="s,AA",
            customers="c,person,city,AA",
        ),
        *make_uploads(
            11, **shared_csvs, sellers="s,BB\ns,CC", payments="o:1,card,1,1.005"
        ),
        *make_uploads(2, **shared_csvs)[:-1],
    ]
    uploads_df = create_dataframe(spark, uploads, UPLOADS.ddl)
    failing_tables = ShopTables.at(spark, str(tmp_path / "stored"))
    monkeypatch.setattr(failing_tables.mart, "append", lambda df: 1 // 0)
    with pytest.raises(ZeroDivisionError):
        load_shop_uploads(uploads_df.where("drop_id < 10"), failing_tables)
    for _ in range(2):
        shop_tables = ShopTables.at(spark, str(tmp_path / "stored"))
        load_shop_uploads(uploads_df, shop_tables)

    assert_rows(
        cast_money_to_double(shop_tables.mart.read()),
        build_marts_per_shop(uploads, tmp_path),
    )
    assert_rows(
        shop_tables.rejected.read().groupBy("drop_id", "status").count(),
        [(2, "ok", 7), (2, "absent", 1)],
    )
    assert_rows(
        shop_tables.records["items"].read().groupBy("drop_id").count(),
        [(1, 2), (11, 2)],
    )
    expected_problems = [
        ("bad_value", 3),
        ("repeated_key", 3),
        ("null_key", 2),
        ("field_count", 2),
    ]
    assert_rows(
        shop_tables.quarantine.read().groupBy("problem").count(), expected_problems
    )
