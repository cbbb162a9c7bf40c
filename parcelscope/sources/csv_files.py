"""Lossless reading and writing of CSV files with headers, including raw table exports."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelscope.operators.concurrency import run_concurrently
from parcelscope.sources.files import Folder
from parcelscope.sources.schemas import CORE_TABLES, MONEY, TableSpec
from parcelscope.sources.tables import Tables

# Strings that represent null in exports from spreadsheets and data tools.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Multiline CSV files are not splittable, so large tables are written as many files to allow parallel reads.
MAX_ROWS_PER_FILE = 500_000

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
}

# Match a line containing one complete, well-formed record. Possessive quantifiers keep matching linear.
_COMPLETE_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A{_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*+\z"
)
_CORRUPT_RECORD_COLUMN = "_misfit_record"


def write_csv(df: DataFrame, path: str, rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Write CSV files to a new folder. Nulls are written as empty fields and empty strings are quoted."""
    formatted_df = df.select(
        [_format_csv_value(F.col(name), dtype).alias(name) for name, dtype in df.dtypes]
    )
    formatted_df.write.options(maxRecordsPerFile=rows_per_file, **_WRITE_OPTIONS).csv(
        path
    )


def _format_csv_value(value: Column, dtype: str) -> Column:
    """Cast to string, preserving timestamp microseconds and avoiding scientific notation for magnitudes >= 1e7."""
    if dtype != "double":
        return value.cast("string")
    decimal_str = F.when(F.abs(value) >= 1e7, value.try_cast("decimal(38,10)")).cast(
        "string"
    )
    return F.coalesce(
        F.regexp_replace(decimal_str, r"(\.\d+?)0+$", "$1"), value.cast("string")
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or a folder of files with the same header. Without a schema, all columns are strings.

    An initial full scan checks for multiline records; if there are none, files can be split across tasks.
    Records with more fields than the header fail the job, and records with fewer are padded with nulls.
    """
    line = F.col("value")
    is_multiline = (
        not spark.read.text(path)
        .where(line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )
    # Use a unique nullValue sentinel so that only unquoted empty fields are read as null.
    reader = spark.read.options(
        nullValue=uuid.uuid4().hex, multiLine=is_multiline, **_READ_OPTIONS
    )
    fields = list(schema or reader.csv(path).schema)
    # Disable column pruning: Spark only checks the field count against the header when it parses every field.
    reader.options(
        columnPruning=False, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    df = reader.csv(path, StructType(fields).add(_CORRUPT_RECORD_COLUMN, "string"))
    *columns, corrupt_record = (df[index] for index in range(len(df.columns)))
    delimiter_count = F.regexp_count(
        F.regexp_replace(corrupt_record, '"[^"]*"', ""), F.lit(",")
    )
    error_msg = F.concat_ws(
        " ",
        F.lit(f"{path} has more than {len(columns)} fields in the record of"),
        *columns[:1],
    )
    return df.where(
        F.when(delimiter_count >= len(columns), F.raise_error(error_msg)).otherwise(
            True
        )
    ).drop(_CORRUPT_RECORD_COLUMN)


def normalize_nulls(column: Column) -> Column:
    return F.when(~column.isin(*NULL_MARKERS), column)


def raw_file_name(role: str) -> str:
    return f"{CORE_TABLES[role].name}.csv"


def export_raw_tables(tables: Tables, raw_dir: str) -> None:
    """Export the eight core tables as CSV to a new raw folder."""
    spark = tables.orders.sparkSession
    run_concurrently(
        spark,
        CORE_TABLES,
        lambda role: write_csv(tables[role], f"{raw_dir}/{raw_file_name(role)}"),
    )


def read_raw_tables(
    spark: SparkSession, raw_dir: str, file_names: Mapping[str, str] | None = None
) -> Tables:
    """Read the eight raw tables and cast them to their declared types. ``file_names`` overrides names by role.

    Columns are matched by name, and those not in the schema are ignored. A missing folder, table or required
    column raises immediately. A record with too many fields, an unparseable value or an amount with fractional
    cents fails lazily, in the job that reads it.
    """
    folder = Folder(spark, raw_dir)
    if not folder.exists():
        raise FileNotFoundError(f"There is no raw folder at {raw_dir}")
    files_by_role = {
        role: (file_names or {}).get(role, raw_file_name(role)) for role in CORE_TABLES
    }
    missing_files = [name for name in files_by_role.values() if not folder.exists(name)]
    if missing_files:
        raise FileNotFoundError(
            f"The raw folder {raw_dir} lacks {', '.join(missing_files)}"
        )

    def read_table(role: str) -> DataFrame:
        return _cast_to_schema(
            read_csv(spark, folder.path(files_by_role[role])), CORE_TABLES[role]
        )

    return Tables.of(**run_concurrently(spark, CORE_TABLES, read_table))


def _cast_to_schema(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    missing_columns = [name for name in spec.required if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(
            f"The raw table {spec.name} lacks the columns {', '.join(missing_columns)}"
        )

    def cast_column(name: str, dtype: str) -> Column:
        if name not in raw_df.columns:
            return F.lit(None).cast(dtype)
        value = normalize_nulls(F.col(name))
        if dtype == "string":
            return value
        # Some tools export integers as floats (e.g. 3.0) when the column contains nulls.
        cast_attempts = [
            value.try_cast(dtype),
            F.regexp_replace(value, r"\.0+$", "").try_cast(dtype),
        ]
        if dtype == MONEY:
            cast_attempts = [
                F.when(
                    cast_attempts[0] == value.try_cast("decimal(38,28)"),
                    cast_attempts[0],
                )
            ]
        error_msg = F.concat(
            F.lit(f"{spec.name}.{name} is not a valid {dtype}: "), value
        )
        return F.when(
            value.isNotNull(), F.coalesce(*cast_attempts, F.raise_error(error_msg))
        )

    return raw_df.select(
        *(cast_column(name, dtype).alias(name) for name, dtype in spec.types.items())
    )
