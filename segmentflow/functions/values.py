"""Warehouse types for landing text: per-value checks and the type ladder.

A column's type is the first of INTEGER, BIGINT, FLOAT, BOOLEAN, DATE that every
non-empty value fits, else text whose width follows the longest value:
VARCHAR(256) up to 50 characters, VARCHAR(500) up to 500, TEXT beyond.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER, BIGINT, FLOAT, BOOLEAN, DATE = "INTEGER", "BIGINT", "FLOAT", "BOOLEAN", "DATE"
VARCHAR_256, VARCHAR_500, TEXT = "VARCHAR(256)", "VARCHAR(500)", "TEXT"
TYPE_LADDER = (INTEGER, BIGINT, FLOAT, BOOLEAN, DATE)

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
INT_PATTERN = r"^-?[0-9]+\z"
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Per-value failure counters kept by the file profile, and the type each one rules out.
FAILURE_COUNTERS = {
    INTEGER: "bad_int",
    BIGINT: "bad_bigint",
    FLOAT: "bad_float",
    BOOLEAN: "bad_bool",
    DATE: "bad_date",
    VARCHAR_256: "over_256",
    VARCHAR_500: "over_500",
}


def present(value: Column) -> Column:
    """Empty text counts as missing."""
    return value.isNotNull() & (value != "")


def fits_bigint(value: Column) -> Column:
    text = F.trim(value)
    return F.coalesce(text.rlike(INT_PATTERN) & text.try_cast("long").isNotNull(), F.lit(False))


def fits_int(value: Column) -> Column:
    text = F.trim(value)
    as_long = F.when(text.rlike(INT_PATTERN), text.try_cast("long"))
    return F.coalesce(as_long.between(INT32_MIN, INT32_MAX), F.lit(False))


def fits_float(value: Column) -> Column:
    text = F.trim(value)
    as_double = F.when(text.rlike(FLOAT_PATTERN), text.try_cast("double"))
    return F.coalesce(
        as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf"))),
        F.lit(False),
    )


def fits_bool(value: Column) -> Column:
    return F.coalesce(F.lower(F.trim(value)).isin("true", "false"), F.lit(False))


def fits_date(value: Column) -> Column:
    text = F.trim(value)
    parsed = F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(parsed.isNotNull(), F.lit(False))


def failure_counters(value: Column) -> list[Column]:
    """Aggregates over the present values of one column: how many fail each type."""
    ok = present(value)
    length = F.char_length(value)
    return [
        F.count_if(ok).alias("n_values"),
        F.count_if(ok & ~fits_int(value)).alias("bad_int"),
        F.count_if(ok & ~fits_bigint(value)).alias("bad_bigint"),
        F.count_if(ok & ~fits_float(value)).alias("bad_float"),
        F.count_if(ok & ~fits_bool(value)).alias("bad_bool"),
        F.count_if(ok & ~fits_date(value)).alias("bad_date"),
        F.count_if(ok & (length > 256)).alias("over_256"),
        F.count_if(ok & (length > 500)).alias("over_500"),
        F.max(F.when(ok, length)).alias("max_len"),
    ]


def type_from_counters(prefix: str = "") -> Column:
    """The type ladder over the columns made by :func:`failure_counters`."""

    def c(name: str) -> Column:
        return F.col(prefix + name)

    return (
        F.when(F.coalesce(c("n_values"), F.lit(0)) == 0, F.lit(VARCHAR_256))
        .when(c("bad_int") == 0, F.lit(INTEGER))
        .when(c("bad_bigint") == 0, F.lit(BIGINT))
        .when(c("bad_float") == 0, F.lit(FLOAT))
        .when(c("bad_bool") == 0, F.lit(BOOLEAN))
        .when(c("bad_date") == 0, F.lit(DATE))
        .when(c("max_len") <= 50, F.lit(VARCHAR_256))
        .when(c("max_len") <= 500, F.lit(VARCHAR_500))
        .otherwise(F.lit(TEXT))
    )


def type_from_profile(profile: dict) -> str:
    """The type ladder over one collected profile row."""
    if not profile.get("n_values"):
        return VARCHAR_256
    for name in TYPE_LADDER:
        if profile[FAILURE_COUNTERS[name]] == 0:
            return name
    longest = profile.get("max_len") or 0
    if longest <= 50:
        return VARCHAR_256
    return VARCHAR_500 if longest <= 500 else TEXT


def failures_for(profile: dict, type_name: str) -> int:
    """How many present values of a profiled column do not fit ``type_name``."""
    counter = FAILURE_COUNTERS.get(type_name)
    return int(profile.get(counter) or 0) if counter else 0


def spark_type(type_name: str) -> str:
    """The Spark SQL type that stores a warehouse type."""
    return {
        INTEGER: "int",
        BIGINT: "bigint",
        FLOAT: "double",
        BOOLEAN: "boolean",
        DATE: "date",
    }.get(type_name, "string")
