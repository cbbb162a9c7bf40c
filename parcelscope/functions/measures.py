"""Aggregation and numeric formatting helpers that give all reports consistent null handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that the row still counts in a rate's denominator."""
    return F.coalesce(condition, F.lit(False))


def rate(flag: Column | str) -> Column:
    """Return the fraction of rows where the flag is true, ignoring nulls."""
    return F.avg(as_column(flag).cast("double"))


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input. Monetary amounts remain exact decimals."""
    return null_as_zero(F.sum(amount))


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, then cast the result to double."""
    return total(amount).cast("double")


def money_mean(amount: Column | str) -> Column:
    """Average monetary amounts as sum / count, since ``avg`` would limit the result to six decimal places."""
    return safe_divide(F.sum(amount), F.count(amount))


def null_as_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the integer quotient, which is exact even for counts beyond double precision."""
    return F.call_function("div", as_column(numerator), as_column(denominator))


def round_double_columns(df: DataFrame, decimals: int) -> DataFrame:
    """Round every double column to match NumPy: scale, round half to even, then scale back."""
    scale = 10.0**decimals
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {name: F.rint(F.col(name) * scale) / scale for name in double_cols}
    )


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal (monetary) column to double for publishing."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
