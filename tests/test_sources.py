"""Inputs are checked against their declared schemas before any work."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ivrlake.plans import ivr_jobs
from ivrlake.sources.readers import SchemaMismatch
from tests.conftest import table_dir


def _copy_with(spark, change, folder):
    for name in ("ivr_calls", "ivr_modules", "ivr_steps"):
        df = spark.read.parquet(os.path.join(table_dir("sf0.001"), f"{name}.parquet"))
        if name == "ivr_calls":
            df = change(df)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_wrong_type_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_with(spark, lambda df: df.withColumn("steps_module", F.col("steps_module").cast("string")), folder)
    with pytest.raises(SchemaMismatch, match="steps_module"):
        ivr_jobs.ivr_input_audit(spark, folder)


def test_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_with(spark, lambda df: df.drop("end_date"), folder)
    with pytest.raises(SchemaMismatch, match="end_date"):
        ivr_jobs.ivr_input_audit(spark, folder)


def test_audit_counts_every_check(spark):
    rows = {r["check"]: r["rows"] for r in ivr_jobs.ivr_input_audit(spark, table_dir("odd")).collect()}
    assert len(rows) == 10 and all(v >= 0 for v in rows.values())
    assert rows["calls_repeated"] > 0 and rows["modules_no_call"] > 0
