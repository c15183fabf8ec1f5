"""Table sinks: replace, reset, and date-ordered or date-partitioned layouts."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ivrlake.session import shuffle_tasks
from ivrlake.sources.schemas import SCHOOL_LOAD_ORDER, TableSpec


#: Table folders written by this process, which it may remove when it replaces them.
_written: set[str] = set()


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new folder for table ``name``, beside the other tables of its database.

    Data of an earlier session may lie in the table's usual folder without the
    catalog knowing it; a new folder never meets such data.
    """
    database, _, table = name.rpartition(".")
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    location = f"{home.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    _written.add(location)
    return location


def _described(spark: SparkSession, name: str, what: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == what).collect()
    return rows[-1]["data_type"] if rows else ""


def remove_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder that this process has written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _remove_if_written_here(spark: SparkSession, location: str) -> None:
    own = next((w for w in _written if w.split(":", 1)[-1].lstrip("/") == location.split(":", 1)[-1].lstrip("/")), None)
    if own:
        remove_folder(spark, own)
        _written.discard(own)


def _version_of(spark: SparkSession, name: str) -> str | None:
    """The stored version that the view ``name`` shows, if `store_table` made that view."""
    found = re.search(rf"\S*{re.escape(name.rpartition('.')[2])}__[0-9a-f]{{12}}", _described(spark, name, "View Text"))
    return found[0] if found else None


def store_table(df: DataFrame, name: str, partition_by: list[str] | None = None, bucket_by: tuple[int, str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and switch to it; return the stored table.

    Each version is a table of its own, and ``name`` is a view of the current one. Changing
    what the view shows is one step in the catalog, so a job that stops at any point leaves
    the former version or the new one under the name, whole. ``df`` may read the
    table it replaces. The former version goes after the switch.

    If ``name`` is still a plain table, made by other means, it is kept as the former
    version; only then is the name absent for a moment.
    """
    spark = df.sparkSession
    version = f"{name}__{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("error").format("parquet").option("path", fresh_location(spark, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(*bucket_by).sortBy(bucket_by[1])
    writer.saveAsTable(version)
    content = f"SELECT * FROM {version}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW {name} AS {content}")
        return spark.table(name)
    if _described(spark, name, "Type") == "VIEW":
        former = _version_of(spark, name)
        spark.sql(f"ALTER VIEW {name} AS {content}")
    else:
        former = f"{name}__{uuid.uuid4().hex[:12]}"
        spark.sql(f"ALTER TABLE {name} RENAME TO {former}")
        try:
            spark.sql(f"CREATE VIEW {name} AS {content}")
        except Exception:
            spark.sql(f"ALTER TABLE {former} RENAME TO {name}")
            raise
    if former and spark.catalog.tableExists(former):
        location = _described(spark, former, "Location")
        spark.sql(f"DROP TABLE {former}")
        _remove_if_written_here(spark, location)
    return spark.table(name)


def replace_table(df: DataFrame, name: str, order_by: list | None = None) -> DataFrame:
    """Create or replace table ``name`` from ``df``, which may read it, and return the stored table."""
    return store_table(df.orderBy(*order_by) if order_by else df, name)


def store_by_key(df: DataFrame, key: str, name: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` in buckets of ``key``, sorted by it.

    Grouping or joining the stored table by ``key`` needs no shuffle. Rows without a key
    all belong to one bucket; they are written by many tasks, in files of their own,
    which a filter on the key skips.
    """
    n = buckets or shuffle_tasks(df.sparkSession)
    spread = F.when(F.col(key).isNull(), F.xxhash64(*df.columns))
    return store_table(df.repartition(n, F.pmod(F.hash(key), F.lit(n)), spread), name, bucket_by=(n, key))


def _ddl_type(declared: str) -> str:
    return {"int": "INT", "date": "DATE"}.get(declared, declared.upper())


def reset_tables(spark: SparkSession, specs: dict[str, TableSpec], prefix: str = "") -> list[str]:
    """Drop the tables if present, children first, and create them empty and typed."""
    order = [n for n in SCHOOL_LOAD_ORDER if n in specs] + [n for n in specs if n not in SCHOOL_LOAD_ORDER]
    for name in reversed(order):
        spark.sql(f"DROP TABLE IF EXISTS {prefix}{name}")
    created = []
    for name in order:
        spec = specs[name]
        cols = ", ".join(f"{c} {_ddl_type(t)}" for c, t in spec.columns)
        spark.sql(f"CREATE TABLE {prefix}{name} ({cols}) USING parquet LOCATION '{fresh_location(spark, prefix + name)}'")
        created.append(f"{prefix}{name}")
    return created


def cluster_by_date(df: DataFrame, column: str, name: str | None = None, files: int | None = None,
                    path: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` (or as Parquet files at the new folder ``path``) in
    ``column`` order and return what was stored, read back.

    Rows are range-partitioned on the column and sorted within each file, so
    every file (and row group) covers a narrow, disjoint date range and a
    range filter on the column skips the others by their min/max statistics.
    """
    spark = df.sparkSession
    n = files or shuffle_tasks(spark)
    # The hash spreads rows of one date, or without a date, over several files.
    tie = F.xxhash64(*df.columns)
    laid_out = df.repartitionByRange(n, F.col(column).asc_nulls_first(), tie).sortWithinPartitions(column)
    if path is not None:
        laid_out.write.parquet(path)
        return spark.read.parquet(path)
    if name is None:
        raise ValueError("give a table name or a path")
    return store_table(laid_out, name)


def partition_by_day(df: DataFrame, day_column: str, name: str, spread: list[str] | None = None,
                     files: int | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` with one folder per ``day_column`` value.

    NULL days get their own folder. Rows are range-partitioned on (day,
    ``spread``) first, so a busy day is written by several tasks rather than one.
    Returns the stored table with the columns in their original order.
    """
    spark = df.sparkSession
    n = files or shuffle_tasks(spark)
    keys = [F.col(day_column).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in (spread or [])]
    laid_out = df.repartitionByRange(n, *keys, F.xxhash64(*df.columns))
    return store_table(laid_out, name, [day_column]).select(*df.columns)
