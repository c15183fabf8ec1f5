"""Sinks replace rather than append, and stored layouts prune reads."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ivrlake.plans import ivr_jobs, school_jobs
from ivrlake.plans.storage import cluster_by_date, replace_table
from tests.conftest import table_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replace_table_replaces(spark):
    base = table_dir("sf0.001")
    n = ivr_jobs.build_ivr_detail(spark, base).count()
    assert ivr_jobs.build_ivr_detail(spark, base).count() == n


def test_self_replacement_keeps_rows(spark):
    base = table_dir("sf0.001")
    n = ivr_jobs.build_ivr_detail(spark, base).count()
    replaced = ivr_jobs.vdn_aggregation_in_place(spark, base)
    assert replaced.columns == ["calls_ivr_id", "calls_vdn_label", "calls_vdn_aggregation"]
    assert replaced.count() == n
    again = replace_table(spark.table("ivr_detail"), "ivr_detail")
    assert again.count() == n
    assert len([t for t in spark.catalog.listTables() if t.name.startswith("ivr_detail__")]) == 1


def test_date_ordered_store_pushes_range(spark):
    base = table_dir("sf0.01")
    rows = school_jobs.modulo_by_start_range(spark, base)
    plan = _plan(rows)
    assert "PushedFilters" in plan and "fecha_inicio" in plan.split("PushedFilters")[1][:300]
    assert rows.where(~F.col("fecha_inicio").between("2024-01-01", "2024-03-31")).count() == 0


def test_detail_by_day_prunes_folders(spark):
    base = table_dir("sf0.01")
    stored = ivr_jobs.cluster_detail_by_day(spark, base)
    one_week = stored.where(F.col("calls_start_date_id").between("20250101", "20250107"))
    plan = _plan(one_week)
    assert "PartitionFilters" in plan and "calls_start_date_id" in plan.split("PartitionFilters")[1][:300]
    expected = ivr_jobs.detail_of(spark, base).where(F.col("calls_start_date_id").between("20250101", "20250107"))
    assert sorted(map(tuple, one_week.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert stored.count() == ivr_jobs.detail_of(spark, base).count()


def test_cluster_by_date_to_path(spark):
    import tempfile

    from ivrlake.plans.storage import cluster_by_date

    rows = school_jobs.conform_bootcamp(spark, table_dir("sf0.01")).drop("bad_columns")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bootcamp"
    stored = cluster_by_date(rows, "fecha_inicio", path=out, files=4)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_date_ordered_files_cover_disjoint_ranges(spark):
    import glob
    import tempfile

    import pyarrow.parquet as pq

    from ivrlake.plans.storage import cluster_by_date

    rows = school_jobs.conform_modulo(spark, table_dir("sf0.1")).drop("bad_columns")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/modulo"
    cluster_by_date(rows, "fecha_inicio", path=out, files=8)
    ranges = []
    for f in glob.glob(f"{out}/*.parquet"):
        col = pq.read_table(f, columns=["fecha_inicio"]).column(0).drop_null()
        if len(col):
            ranges.append((min(col.to_pylist()), max(col.to_pylist())))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_failed_write_keeps_former_table(spark):
    replace_table(spark.range(5), "kept_on_failure")
    with pytest.raises(Exception):
        replace_table(spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), "kept_on_failure")
    assert spark.table("kept_on_failure").count() == 5


def test_unknown_folder_of_earlier_session_is_left_alone(spark):
    home = spark.catalog.getDatabase("default").locationUri
    spark.range(3).write.parquet(f"{home}/met_before")
    assert replace_table(spark.range(7), "met_before").count() == 7
    assert replace_table(spark.range(8), "met_before").count() == 8
    assert spark.read.parquet(f"{home}/met_before").count() == 3


def test_rows_without_date_are_spread(spark):
    rows = spark.range(4000).select("id", F.lit(None).cast("date").alias("day"))
    stored = cluster_by_date(rows, "day", "undated", files=8)
    assert stored.select(F.input_file_name()).distinct().count() > 4


def test_existing_folder_is_not_overwritten(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/kept")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cluster_by_date(spark.range(5), "id", path=f"{tmp_path}/kept")
    assert spark.read.parquet(f"{tmp_path}/kept").count() == 3


def test_range_read_writes_nothing(spark):
    created = school_jobs.modulo_by_start_range(spark, table_dir("sf0.001"))
    files = sorted(spark.table("modulo_by_start").inputFiles())
    read = school_jobs.starting_between(spark.table("modulo_by_start"), "2024-01-01", "2024-03-31")
    assert sorted(map(tuple, read.collect()), key=str) == sorted(map(tuple, created.collect()), key=str)
    assert sorted(spark.table("modulo_by_start").inputFiles()) == files


@pytest.mark.parametrize("job", [ivr_jobs.vdn_aggregation, ivr_jobs.first_document, ivr_jobs.info_by_dni_flag,
                                 ivr_jobs.build_ivr_summary_per_call, ivr_jobs.outage_calls_by_day])
def test_jobs_read_a_stored_detail(spark, job):
    base = table_dir("sf0.001")
    replace_table(ivr_jobs.detail_of(spark, base), "detail_kept")
    built = sorted(map(tuple, job(spark, base).collect()), key=str)
    assert sorted(map(tuple, job(spark, base, stored="detail_kept").collect()), key=str) == built
    replace_table(spark.table("detail_kept").limit(0), "detail_kept")
    assert job(spark, base, stored="detail_kept").count() == 0


@pytest.mark.parametrize("stop_at", ["ALTER VIEW", "DROP TABLE"])
def test_a_stop_leaves_one_whole_version(spark, monkeypatch, stop_at):
    replace_table(spark.range(5), "stopped")
    run = type(spark).sql

    def stopping(self, query, *args, **options):
        if query.startswith(stop_at):
            raise KeyboardInterrupt
        return run(self, query, *args, **options)

    monkeypatch.setattr(type(spark), "sql", stopping)
    with pytest.raises(KeyboardInterrupt):
        replace_table(spark.range(7).withColumn("more", F.lit("x")), "stopped")
    monkeypatch.undo()
    assert spark.table("stopped").count() == (5 if stop_at == "ALTER VIEW" else 7)
    assert replace_table(spark.table("stopped").limit(2), "stopped").count() == 2


def test_a_plain_table_is_replaced(spark):
    spark.range(4).write.saveAsTable("plain")
    assert replace_table(spark.table("plain").where("id > 1"), "plain").count() == 2
    assert spark.table("plain").count() == 2


def test_refresh_keeps_tables_in_step(spark):
    base = table_dir("sf0.001")
    first = sorted(map(tuple, ivr_jobs.refresh_ivr_tables(spark, base).collect()))
    assert len({calls for _, _, calls in first}) == 1 and len({rows for name, rows, _ in first if name != "ivr_summary"}) == 1
    assert sorted(map(tuple, ivr_jobs.refresh_ivr_tables(spark, base).collect())) == first
    assert sorted(map(tuple, ivr_jobs.refresh_ivr_tables(spark, base, stored="ivr_detail").collect())) == first
    assert len(spark.table("ivr_detail").columns) == 26


def test_stored_detail_groups_without_shuffle(spark):
    ivr_jobs.refresh_ivr_tables(spark, table_dir("sf0.001"))
    by_call = spark.table("ivr_detail").groupBy("calls_ivr_id").agg(F.max("module_sequece"))
    assert "Exchange" not in _plan(by_call)
