"""Parse and validate CSV files uploaded by shops, stored as one row of text per file.

Spark's CSV reader is unsuitable because column order varies by file and malformed records must be
classified. Records and fields are split with regular expressions during the scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.sources.csv_files import normalize_nulls
from parcelscope.sources.schemas import CORE_TABLES, MONEY, TIME

# Possessive quantifiers never backtrack, so matching takes linear time and a long field cannot overflow the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)

# Accepted text format for each data type.
VALUE_FORMATS = {
    "int": r"-?[0-9]{1,9}",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
    MONEY: r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
}


def _split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _parse_header(record: Column) -> Column:
    return F.transform(_split_fields(record), _unquote)


def parse_uploads(uploads: DataFrame, table_name: str) -> DataFrame:
    """Parse a table's uploads into one typed row per data record, with its ``file_id`` and ``problem``.

    ``problem`` is the first of ``missing_column``, ``field_count`` or ``bad_value`` that applies, or null if valid.
    """
    return parse_upload_records(
        uploads, table_name, CORE_TABLES[table_name].columns
    ).drop("drop_id", "record_no")


def parse_upload_records(
    uploads: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Parse only ``columns`` as in ``parse_uploads``, adding each record's ``drop_id`` and zero-based ``record_no``."""
    records = F.col("records")
    source_columns = ("drop_id", "file_id")
    files_df = (
        uploads.where(F.col("table_name") == table_name)
        .select(
            *source_columns,
            F.array_remove(
                F.regexp_extract_all("content", F.lit(_RECORD_PATTERN)), ""
            ).alias("records"),
        )
        .withColumn("header", _parse_header(F.get(records, 0)))
        .select(
            *source_columns,
            "records",
            F.size("header").alias("width"),
            F.array(
                *(F.array_position("header", name).cast("int") - 1 for name in columns)
            ).alias("places"),
        )
    )
    raw_records_df = (
        files_df.select(
            "*",
            F.posexplode(F.slice(records, 2, F.size(records))).alias(
                "record_no", "record"
            ),
        )
        .withColumn("fields", _split_fields(F.col("record")))
        .withColumns(
            {
                name: _unquote(F.get("fields", F.col("places")[i]))
                for i, name in enumerate(columns)
            }
        )
        .withColumns({name: normalize_nulls(F.col(name)) for name in columns})
    )

    parsed_values = {
        name: _parse_value(F.col(name), CORE_TABLES[table_name].types[name])
        for name in columns
    }
    has_bad_value = reduce(
        or_,
        (
            F.col(name).isNotNull() & value.isNull()
            for name, value in parsed_values.items()
        ),
    )
    parse_error = (
        F.when(F.array_min("places") < 0, "missing_column")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(has_bad_value, "bad_value")
    )
    return raw_records_df.withColumns(parsed_values | {"problem": parse_error}).select(
        *source_columns, "record_no", *columns, "problem"
    )


def _parse_value(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    return F.when(
        text.rlike(rf"\A{VALUE_FORMATS[data_type]}\z"), text.try_cast(data_type)
    )


def validate_upload_folders(uploads: DataFrame) -> DataFrame:
    """Report whether each upload folder contains each required table with its required columns.

    If a folder has several files for one table, the file with the highest ``file_id`` is used.
    """
    table_col = F.col("table_name")
    required_columns = F.coalesce(
        *(
            F.when(table_col == name, F.lit(sorted(spec.required)))
            for name, spec in CORE_TABLES.items()
        )
    )
    files_df = uploads.withColumn(
        "first_record", F.regexp_extract("content", _RECORD_PATTERN, 1)
    ).withColumn(
        "missing",
        F.when(
            F.col("first_record") != "",
            F.array_except(required_columns, _parse_header(F.col("first_record"))),
        ),
    )
    is_incomplete = F.size("missing") > 0
    file_result = F.struct(
        "file_id",
        F.when(F.col("missing").isNull(), "empty")
        .when(is_incomplete, "incomplete")
        .otherwise("ok")
        .alias("status"),
        F.when(is_incomplete, F.array_join("missing", ",")).alias("missing_columns"),
    )
    folders_df = (
        files_df.withColumn("finding", file_result)
        .groupBy("drop_id")
        .agg(
            *(
                F.max(F.when(table_col == name, F.col("finding"))).alias(name)
                for name in CORE_TABLES
            )
        )
    )
    checks = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.coalesce(f"{name}.status", F.lit("absent")).alias("status"),
            F.col(f"{name}.missing_columns"),
        )
        for name in CORE_TABLES
    ]
    return folders_df.select("drop_id", F.array(*checks).alias("checks")).select(
        "drop_id",
        F.inline("checks"),
        F.forall("checks", lambda check: check["status"] == "ok").alias("drop_ok"),
    )
