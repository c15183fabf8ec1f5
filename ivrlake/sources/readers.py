"""Readers that check an input against its declared schema before any work."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ivrlake.session import ensure_utc, fit_shuffles
from ivrlake.sources.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """A declared input column is missing or has another type."""


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    # A zone-less timestamp holds the same UTC wall time in a UTC session.
    return isinstance(declared, T.TimestampType) and isinstance(actual, T.TimestampNTZType)


def validate_schema(df: DataFrame, declared: T.StructType, name: str = "input") -> DataFrame:
    """Fail when a declared column is missing or typed differently; keep only declared columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"{name}.{field.name} is missing")
        elif not _compatible(actual[field.name], field.dataType):
            problems.append(
                f"{name}.{field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    cols = []
    for field in declared.fields:
        c = F.col(field.name)
        if actual[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files of a table."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(where).getLength()


def mean_file_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a file under ``path``, on average."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    summary = where.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(where)
    return summary.getLength() // max(1, summary.getFileCount())


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet`` and check it against the declared schema."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(base, name))
    fit_shuffles(spark, stored_bytes(spark, table_path(base, name)))
    return validate_schema(df, INPUT_SCHEMAS[name], name)


def read_inputs(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, base, n) for n in names]
