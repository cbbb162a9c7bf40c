"""Test CSV ingestion from raw directories and uploads. All malformed and edge-case text here is synthetic."""

import csv
import io
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from parcelscope.jobs.ingest import IngestTables, ingest_uploads, validate_timelines
from parcelscope.plans import intake
from parcelscope.session import session_settings
from parcelscope.sources.csv_files import (
    NULL_MARKERS,
    export_raw_tables,
    read_csv,
    read_raw_tables,
    write_csv,
)
from parcelscope.sources.schemas import CORE_TABLES, MONEY, TIME, UPLOADS
from parcelscope.sources.tables import read_tables
from parcelscope.sources.uploads import validate_upload_folders, parse_uploads
from tests.building import create_dataframe, read_rows
from tests.comparing import assert_rows

TEXT_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "#",
    "é",
    "😀",
    "\ufeff",
    "\x00",
    "'",
    "NA",
]
TIMESTAMP_STRINGS = [
    "2021-02-03 04:05:06",
    "2021-02-03",
    "2021-02-30",
    "2021-2-3",
    "2021-02-03T04:05:06",
    "2021-02-03 24:00:00",
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "0000-01-01",
    "2021-02-03\n",
    " 2021-02-03",
    "2021-02-03 23:59:60",
    "1500-03-01",
    "null",
    "",
]
NUMBER_STRINGS = [
    "5",
    "-12",
    "007",
    "+5",
    "4.0",
    "1234567890",
    " 5",
    "٥",
    "5\n",
    "N/A",
    "",
]


def random_text(rng: random.Random) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5)))


def random_uploads(role: str) -> list[tuple]:
    rng, spec = random.Random(role), CORE_TABLES[role]

    def format_record(fields: list[str]) -> str:
        quote_flags = [
            bool(re.search('[,"\r\n\ufeff]', field)) or rng.random() < 0.2
            for field in fields
        ]
        return ",".join(
            '"' + field.replace('"', '""') + '"' if q else field
            for field, q in zip(fields, quote_flags)
        )

    def random_value(column: str) -> str:
        choices = {
            TIME: TIMESTAMP_STRINGS[:2] * 30
            + TIMESTAMP_STRINGS
            + EDGE_CASE_TIMESTAMP_STRINGS,
            "int": NUMBER_STRINGS,
        }.get(spec.types.get(column))
        return rng.choice(choices) if choices else random_text(rng)

    files = ["", "\ufeff", "\n\r\n", ",".join(spec.columns), '""\n""']
    for _ in range(60):
        header = spec.columns + rng.choice([[], [], ["extra\nnote"], ["order_id"]])
        header = rng.sample(header, len(header) - (rng.random() < 0.15))
        records = [[random_value(column) for column in header] for _ in range(8)]
        lines = [
            format_record(header),
            *map(
                format_record,
                [*records, records[0], records[1][:-2], [*records[2], "x"]],
            ),
        ]
        lines.insert(rng.randrange(len(lines)), "")
        line_ending = rng.choice(["\n", "\r\n"])
        files.append(
            rng.choice(["", "\ufeff"])
            + line_ending.join(lines)
            + rng.choice(["", line_ending])
        )
    return [(file_id, file_id, role, content) for file_id, content in enumerate(files)]


def parse_csv_records(content: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def parse_value(text: str, data_type: str):
    if data_type == "int":
        return int(text) if re.fullmatch(r"-?[0-9]{1,9}", text) else None
    if data_type == MONEY:
        return (
            Decimal(f"{Decimal(text):.2f}")
            if re.fullmatch(r"-?[0-9]{1,10}([.][0-9]{1,2})?", text)
            else None
        )
    if data_type == TIME:
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return (
            timestamp
            if text
            in (timestamp.isoformat(" ", "seconds"), timestamp.date().isoformat())
            else None
        )
    return text


def parse_uploads_in_python(uploads: list[tuple], role: str) -> list[tuple]:
    spec, rows = CORE_TABLES[role], []
    for file_id, _, table, content in uploads:
        header, *records = (table == role and parse_csv_records(content)) or [[]]
        for record in records:
            fields = dict(reversed(list(zip(header, record))))
            raw_values = {
                name: fields[name]
                for name in spec.columns
                if fields.get(name, "") not in NULL_MARKERS
            }
            parsed_values = {
                name: parse_value(text, spec.types[name])
                for name, text in raw_values.items()
            }
            errors = {
                "missing_column": not set(spec.columns) <= set(header),
                "field_count": len(record) != len(header),
                "bad_value": None in parsed_values.values(),
            }
            rows.append(
                (
                    file_id,
                    *map(parsed_values.get, spec.columns),
                    next(filter(errors.get, errors), None),
                )
            )
    return rows


@pytest.mark.parametrize("role", ["orders", "reviews"])
def test_parsing_random_uploads_matches_python_reference(spark, role):
    uploads = random_uploads(role)
    expected = parse_uploads_in_python(uploads, role)
    assert {row[-1] for row in expected} == {
        None,
        "missing_column",
        "field_count",
        "bad_value",
    }
    assert_rows(
        parse_uploads(create_dataframe(spark, uploads, UPLOADS.ddl), role), expected
    )


@pytest.mark.parametrize("role", ["orders", "reviews", "items", "payments"])
def test_ingesting_sample_uploads_matches_python_reference(spark, large_dir, role):
    query = getattr(intake, f"{role}_csv_ingest")
    assert_rows(
        query(spark, large_dir),
        parse_uploads_in_python(read_rows(large_dir, "uploads"), role),
    )


def test_parses_long_comment_with_escaped_quotes(spark):
    comment = 'x"",\r\n' * 100_000
    content = f'{",".join(CORE_TABLES["reviews"].columns)}\nr,o,1,"{comment}",'
    [row] = parse_uploads(
        create_dataframe(spark, [(1, 1, "reviews", content)], UPLOADS.ddl), "reviews"
    ).collect()
    assert (
        row.review_comment_message == comment.replace('""', '"') and row.problem is None
    )


def test_flags_uploaded_amounts_that_exceed_decimal_scale(spark):
    content = (
        ",".join(CORE_TABLES["payments"].columns)
        + "\no,1,card,1,-12.5\no,2,card,1,1.005"
    )
    parsed_df = parse_uploads(
        create_dataframe(spark, [(1, 1, "payments", content)], UPLOADS.ddl), "payments"
    )
    assert_rows(
        parsed_df.select("payment_value", "problem"),
        [(Decimal("-12.50"), None), (None, "bad_value")],
    )


def test_ingestion_resumes_without_duplicates(spark, tmp_path, monkeypatch):
    rows = random_uploads("orders")
    uploads_df = create_dataframe(spark, rows, UPLOADS.ddl)
    interrupted = IngestTables.at(spark, str(tmp_path))
    ingest_uploads(uploads_df.where("file_id < 20"), "orders", interrupted)
    monkeypatch.setattr(interrupted.clean, "append", lambda df: None)
    ingest_uploads(uploads_df, "orders", interrupted)

    resumed = IngestTables.at(spark, str(tmp_path))
    ingest_uploads(uploads_df, "orders", resumed)
    expected = parse_uploads_in_python(rows, "orders")
    assert_rows(resumed.clean.read(), [row[:-1] for row in expected if not row[-1]])
    assert_rows(resumed.quarantine.read(), [row for row in expected if row[-1]])


def test_upload_folder_validation_matches_python_reference(spark, medium_dir):
    edge_cases = [
        (-1 - file_id, -1 - file_id, *fields)
        for file_id, _, *fields in random_uploads("reviews")
    ]
    uploads = [
        *read_rows(medium_dir, "uploads"),
        *edge_cases,
        (-999, -999, "other", "a,b"),
    ]
    files = {
        (folder_id, table): parse_csv_records(content)
        for _, folder_id, table, content in uploads
    }

    def validate_file(folder_id: int, role: str) -> tuple:
        if not files.get((folder_id, role)):
            return ("empty" if (folder_id, role) in files else "absent"), None
        missing = sorted(
            set(CORE_TABLES[role].required) - set(files[folder_id, role][0])
        )
        return ("incomplete", ",".join(missing)) if missing else ("ok", None)

    expected = [
        (
            folder_id,
            role,
            *validate_file(folder_id, role),
            all(validate_file(folder_id, other)[0] == "ok" for other in CORE_TABLES),
        )
        for folder_id in {folder_id for folder_id, _ in files}
        for role in CORE_TABLES
    ]
    assert_rows(
        validate_upload_folders(create_dataframe(spark, uploads, UPLOADS.ddl)), expected
    )


def test_each_order_is_written_exactly_once_to_clean_or_quarantine_table(
    spark, awkward_dir, tmp_path
):
    tables = IngestTables.at(spark, str(tmp_path))
    for _ in range(2):
        validate_timelines(read_tables(spark, awkward_dir).orders, tables)
    stored_df = tables.clean.read().union(tables.quarantine.read().drop("broken_rules"))
    assert_rows(stored_df, read_rows(awkward_dir, "orders"))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        (random_text(rng), rng.choice([None, random_text(rng)])) for _ in range(3_000)
    ] + [(None, None)]
    df = create_dataframe(spark, rows, "first string, last string")
    write_csv(df, str(tmp_path / "text"))
    assert_rows(read_csv(spark, str(tmp_path / "text")), rows)


def test_large_amounts_are_written_without_scientific_notation(spark, tmp_path):
    amounts = ["0.0", "15843553.24", "-100000000.0", "12345678.12345679"]
    write_csv(
        create_dataframe(spark, [(float(text),) for text in amounts], "amount double"),
        str(tmp_path / "amounts"),
    )
    assert_rows(
        read_csv(spark, str(tmp_path / "amounts")), [(text,) for text in amounts]
    )


@pytest.mark.usefixtures("daylight_saving_zone")
def test_raw_tables_round_trip_except_for_null_markers(spark, awkward_dir, tmp_path):
    export_raw_tables(read_tables(spark, awkward_dir), str(tmp_path))
    loaded_tables = read_raw_tables(spark, str(tmp_path))
    for role in CORE_TABLES:
        expected = [
            [None if value in NULL_MARKERS else value for value in row]
            for row in read_rows(awkward_dir, role)
        ]
        assert_rows(loaded_tables[role], expected)


def test_column_profile(spark, medium_dir):
    expected = []
    for role, spec in CORE_TABLES.items():
        for (name, data_type), column in zip(
            spec.types.items(), zip(*read_rows(medium_dir, role))
        ):
            values = [
                value
                for value in column
                if value is not None and value not in NULL_MARKERS
            ]
            total_length = sum(map(len, values)) if data_type == "string" else None
            expected.append(
                (
                    spec.name,
                    name,
                    len(column),
                    len(column) - len(values),
                    len(set(values)),
                    total_length,
                )
            )
    assert_rows(intake.csv_table_scan(spark, medium_dir), expected)


@pytest.fixture
def raw_dir(tmp_path):
    for spec in CORE_TABLES.values():
        (tmp_path / f"{spec.name}.csv").write_text(",".join(spec.required) + "\n")
    return tmp_path


def test_raw_columns_are_resolved_by_name_in_renamed_file(spark, raw_dir):
    (raw_dir / "shops.csv").write_bytes(
        '\ufeff"seller_state",zip,seller_id\r\n"NA",1,s1\r\nSP ,2,"s,2"\r\n'.encode()
    )
    sellers_df = read_raw_tables(spark, str(raw_dir), {"sellers": "shops.csv"}).sellers
    assert_rows(sellers_df, [("s1", None, None), ("s,2", None, "SP ")])


def test_raw_integers_accept_zero_fractional_part(spark, raw_dir):
    (raw_dir / "order_reviews.csv").write_text(
        "review_id,order_id,review_score\nr,o,4.0\nr,o,\n"
    )
    assert_rows(
        read_raw_tables(spark, str(raw_dir)).reviews.select("review_score"),
        [(4,), (None,)],
    )


def test_read_raw_tables_raises_descriptive_errors(spark, raw_dir):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_raw_tables(spark, str(raw_dir / "nowhere"))
    with pytest.raises(FileNotFoundError, match="lacks lines.csv"):
        read_raw_tables(spark, str(raw_dir), {"items": "lines.csv"})
    with pytest.raises(
        ValueError, match="market_sellers lacks the columns seller_id, seller_state"
    ):
        read_raw_tables(spark, str(raw_dir), {"sellers": "market_products.csv"})
    (raw_dir / "order_reviews.csv").write_text(
        "review_id,order_id,review_score\nr,o,five\n"
    )
    with pytest.raises(Exception, match="order_reviews.review_score .* five"):
        read_raw_tables(spark, str(raw_dir)).reviews.collect()


@pytest.mark.parametrize(
    "first_record", ["o1,1,card,1,5", 'o1,1,"two\nlines, quoted",1,5']
)
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (
            "o2,1,card,1,1,234.50",
            "order_payments.csv has more than 5 fields in the record of o2",
        ),
        ("o2,1,card,1,,", "order_payments.csv has more than 5 fields"),
        ("o2,1,card,1,1.005", "order_payments.payment_value .* 1.005"),
    ],
)
def test_read_raw_tables_raises_instead_of_truncating_or_rounding(
    spark, raw_dir, first_record, record, complaint
):
    header = ",".join(CORE_TABLES["payments"].columns)
    (raw_dir / "order_payments.csv").write_text(f"{header}\n{first_record}\n{record}")
    with pytest.raises(Exception, match=complaint):
        read_raw_tables(spark, str(raw_dir)).payments.select("payment_value").collect()


def test_read_raw_tables_null_pads_short_records_and_accepts_trailing_zeros(
    spark, raw_dir
):
    header = "payment_value,order_id,payment_type,payment_installments"
    (raw_dir / "order_payments.csv").write_text(f'{header}\n1.500,"a,b,c,d"\n')
    assert_rows(
        read_raw_tables(spark, str(raw_dir)).payments,
        [("a,b,c,d", None, None, None, Decimal("1.50"))],
    )


@pytest.mark.parametrize("last_text", ["one line", "two\nlines"])
def test_large_file_is_split_into_partitions_unless_it_has_multiline_records(
    spark, tmp_path, last_text
):
    rng = random.Random(6)
    rows = [
        (str(row_id), re.sub("[\r\n]", "", random_text(rng)))
        for row_id in range(20_000)
    ] + [("last", last_text)]
    write_csv(
        create_dataframe(spark, rows, "id string, text string").coalesce(1),
        str(tmp_path / "one"),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        loaded_df = read_csv(spark, str(tmp_path / "one"))
        assert (loaded_df.rdd.getNumPartitions() > 5) == ("\n" not in last_text)
        assert_rows(loaded_df, rows)
        assert loaded_df.count() == len(rows)
