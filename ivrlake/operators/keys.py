"""Surrogate keys for staging rows that arrive without one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivrlake.operators.skew import consecutive_ids


def assign_surrogate_keys(df: DataFrame, key: str, existing_max: int | None = None) -> DataFrame:
    """Give rows with a NULL ``key`` consecutive keys after the largest existing key.

    Exact repeated rows count once. With m the largest non-NULL key (0 when
    none, or ``existing_max`` when larger) and r keyless rows, those rows get
    m+1..m+r, each once, with no gaps; keyed rows are unchanged.
    """
    rows = df.distinct()
    top = rows.agg(F.max(key).alias("m")).collect()[0]["m"]
    start = max(int(top or 0), int(existing_max or 0))
    keyed = rows.where(F.col(key).isNotNull())
    fresh = consecutive_ids(rows.where(F.col(key).isNull()).drop(key), "_new", start)
    fresh = fresh.select(*[F.col("_new").alias(key) if c == key else F.col(c) for c in df.columns])
    return keyed.select(*df.columns).unionByName(fresh.withColumn(key, F.col(key).cast(df.schema[key].dataType)))
