"""Key assignment and loading laws of the school staging jobs."""

from __future__ import annotations

from collections import Counter

import pytest

from ivrlake.operators import integrity
from ivrlake.plans import school_jobs
from ivrlake.sources import SCHOOL_SPECS
from ivrlake.sources.schemas import SCHOOL_LOAD_ORDER
from tests.conftest import duckdb_rows, table_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,table,key", [
    (school_jobs.assign_alumno_keys, "alumno", "alumno_id"),
    (school_jobs.assign_enrolment_keys, "bootcamp_alumno", "btc_alumn_id"),
])
def test_assign_keys_laws(spark, scale, job, table, key):
    base = table_dir(scale)
    staged = duckdb_rows(base, f"SELECT DISTINCT * FROM {table}")
    cols = spark.read.parquet(f"{base}/{table}.parquet").columns
    k = cols.index(key)
    top = max((r[k] for r in staged if r[k] is not None), default=0)
    keyless = [r for r in staged if r[k] is None]
    got = [tuple(r) for r in job(spark, base).collect()]
    assert len(got) == len(staged)
    keyed = Counter(tuple(r) for r in staged if r[k] is not None)
    assert Counter(r for r in got if r[k] is not None and r[k] <= top) == keyed
    new_keys = sorted(r[k] for r in got if r[k] > top)
    assert new_keys == list(range(top + 1, top + 1 + len(keyless)))
    def strip(r):
        return r[:k] + r[k + 1:]

    assert Counter(strip(r) for r in got if r[k] > top) == Counter(strip(r) for r in keyless)


def _rows(spark, name):
    return spark.table(name).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_school_tables(spark, scale):
    base = table_dir(scale)
    first = {r["table_name"]: (r["loaded"], r["quarantined"]) for r in school_jobs.load_school_tables(spark, base).collect()}
    sizes = {t: spark.table(t).count() for t in SCHOOL_LOAD_ORDER}
    second = {r["table_name"]: (r["loaded"], r["quarantined"]) for r in school_jobs.load_school_tables(spark, base).collect()}
    assert {t: spark.table(t).count() for t in SCHOOL_LOAD_ORDER} == sizes
    assert set(first) == set(SCHOOL_LOAD_ORDER)
    quarantine = Counter(r["table_name"] for r in _rows(spark, school_jobs.QUARANTINE_TABLE))
    for t in SCHOOL_LOAD_ORDER:
        distinct = duckdb_rows(base, f"SELECT count(*) FROM (SELECT DISTINCT * FROM {t})")[0][0]
        loaded, quarantined = first[t]
        assert loaded + quarantined == distinct, t
        assert sizes[t] == loaded, t
        assert quarantine[t] == quarantined, t
        assert second[t] == first[t], t
    for t in SCHOOL_LOAD_ORDER:
        spec = SCHOOL_SPECS[t]
        df = spark.table(t)
        assert integrity.primary_key_violations(df, spec.key).count() == 0, t
        for cols in spec.unique:
            if len(cols) == 1:
                fixed = spec.declared(cols[0]).startswith("char")
                assert integrity.unique_violations(df, cols[0], fixed).count() == 0, t
            else:
                assert integrity.link_duplicates(df, list(cols)).count() == 0, t
        if spec.not_null:
            assert integrity.not_null_violations(df, list(spec.not_null)).count() == 0, t
        for fk in spec.foreign_keys:
            parent = spark.table(fk.parent)
            assert integrity.foreign_key_violations(df, parent, fk.column, fk.parent_column).count() == 0, t
