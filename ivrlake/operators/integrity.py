"""Declared table rules checked over whole tables.

Each audit returns its violations as a DataFrame, so an empty result means the
table satisfies the rule. Counting audits are grouped counts with map-side
partial aggregation; reference checks are anti joins against the parent's
distinct keys, which Spark broadcasts when the parent's size allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur in more than one row, with their row counts."""
    counts = df.groupBy(key).agg(F.count("*").alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1))


def unique_violations(df: DataFrame, column: str, fixed_width: bool = False) -> DataFrame:
    """Non-NULL values used by more than one row.

    For a fixed-width (CHAR) column, trailing blanks do not count, so values are
    compared and reported without them; letter case and leading blanks count.
    """
    value = F.rtrim(F.col(column)) if fixed_width else F.col(column)
    values = df.select(value.alias(column)).where(F.col(column).isNotNull())
    return values.groupBy(column).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)


def link_duplicates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs of non-NULL values listed in more than one row, with their row counts."""
    present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    return present.groupBy(*columns).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)


def not_null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with NULL in any required column; an empty string is a value."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def foreign_key_violations(child: DataFrame, parent: DataFrame, column: str, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (NULL parent keys match nothing)."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    present = child.where(F.col(column).isNotNull())
    return present.join(keys, present[column] == keys["_parent_key"], "left_anti")
