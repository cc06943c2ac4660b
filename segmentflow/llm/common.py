"""Helpers shared by the text-corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.session import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    Inside a lambda the optimizer would otherwise put the whole expression in place of
    every use and compute it again for every element.
    """
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def running_sums(values: Column, block: int = 64) -> Column:
    """Sum of the elements before each element of an array of numbers.

    Works in blocks, so that an array of n elements takes about ``n * block`` steps.
    """
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)

    def sums(v: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(v) - 1) / block).cast("int")),
            lambda b: F.slice(v, b * block + 1, F.lit(block)),
        )
        return let(blocks, lambda bs: let(F.transform(bs, total), lambda totals: F.flatten(
            F.transform(bs, lambda part, b: let(total(F.slice(totals, F.lit(1), b)), lambda base: F.transform(
                part, lambda _, i: base + total(F.slice(part, F.lit(1), i)))))
        )))

    return let(values, lambda v: F.when(F.size(v) > 0, sums(v)).otherwise(F.array().cast("array<bigint>")))


def stored(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Later steps then start from the files: nothing is computed twice, and a lost
    executor costs only its running tasks.
    """
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: Column, salts: int = 16) -> DataFrame:
    """Left join of ``rows`` to ``table``, which has one row per ``key``.

    ``rows`` of one key are dealt over ``salts`` partitions by ``spread_by`` and ``table``
    is repeated for each, so that a key holding a large share of the rows is no hot task.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    repeated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(repeated, [key, "_salt"], "left").drop("_salt")
