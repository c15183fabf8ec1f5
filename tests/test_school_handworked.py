"""Audits and load of six small school tables, with results worked out by hand.

The people and courses are made up for the tests. Each broken rule appears once or twice.
"""

from __future__ import annotations

import pytest

from ivrlake.plans import school_jobs

TABLES = {
    "alumno": ("alumno_id long, nombre string, apellido string, correo string, telefono string", [
        (1, "Ana", "A", "ana@example.org", None),  # key and e-mail used twice
        (1, "Eva", "E", "eva@example.org", None),
        (2, "Leo", "L", "ana@example.org", None),
        (3, "Noa", "N", None, None),
        (4, "Pau", "P", "pau@example.org", None),
        (None, "Sol", "S", "sol@example.org", None),  # gets key 5 when loaded
    ]),
    "profesor": ("profesor_id long, nombre string, apellido string, correo string, telefono string, cargo string", [
        (1, "Ida", "I", "ida@example.org", None, None),
        (2, "Max", "M", "ida@example.org  ", None, None),  # trailing blanks do not count
        (3, "Zoe", "Z", "Ida@example.org", None, None),  # letter case does
    ]),
    "bootcamp": ("bootcamp_id long, nombre_bootcamp string, fecha_inicio string, fecha_terminacion string", [
        (1, "Datos", "2024-01-10", "2024-03-10"),
        (2, "Web", "2024-02-30", None),  # no such day
    ]),
    "modulo": ("modulo_id long, nombre_modulo string, numero_clases string, fecha_inicio string, fecha_terminacion string, profesor_id long", [
        (1, "SQL", " 12 ", "2024-01-10", "2024-01-20", 3),
        (2, "R", "12\n", None, None, 3),  # only blanks may surround an integer
        (3, "Go", "5", None, None, 9),  # no such teacher
        (4, "C", None, None, None, None),
        (5, "Rust", "5", None, None, 1),  # the teacher is staged but not loaded
    ]),
    "bootcamp_alumno": ("btc_alumn_id long, bootcamp_id long, alumno_id long", [
        (1, 1, 4), (2, 1, 4),  # one student enrolled twice
        (3, 1, 7),  # no such student
        (None, 1, 5),
    ]),
    "bootcamp_modulo": ("btc_mod_id long, bootcamp_id long, modulo_id long", [
        (1, 1, 1), (2, 8, 1), (3, None, None),
    ]),
}


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("school"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_audit_lists_every_violation(spark, school):
    got = {tuple(r) for r in school_jobs.audit_school_tables(spark, school).collect()}
    assert got == {
        ("pk_violations_alumno", "1", 2),
        ("pk_violations_alumno", None, 1),
        ("pk_violations_bootcamp_alumno", None, 1),
        ("unique_email_alumno", "ana@example.org", 2),
        ("unique_email_profesor", "ida@example.org", 2),
        ("duplicate_enrolment_pairs", "1,4", 2),
        ("null_email_alumno", "3", 1),
        ("fk_modulo_profesor", "3", 1),
        ("fk_enrolment_alumno", "3", 1),
        ("fk_enrolment_alumno", None, 1),
        ("fk_syllabus_bootcamp", "2", 1),
    }


def test_conformed_values(spark, school):
    got = {r["modulo_id"]: (r["numero_clases"], r["bad_columns"]) for r in school_jobs.conform_modulo(spark, school).collect()}
    assert got == {1: (12, None), 2: (None, "numero_clases"), 3: (5, None), 4: (None, None), 5: (5, None)}


def test_load_keeps_rows_that_pass_every_rule(spark, school):
    got = {tuple(r) for r in school_jobs.load_school_tables(spark, school).collect()}
    assert got == {
        ("profesor", 1, 2), ("bootcamp", 1, 1), ("alumno", 2, 4), ("modulo", 2, 3), ("bootcamp_alumno", 1, 3), ("bootcamp_modulo", 2, 1),
    }
    assert {(r["alumno_id"], r["nombre"]) for r in spark.table("alumno").collect()} == {(4, "Pau"), (5, "Sol")}
    assert [tuple(r) for r in spark.table("bootcamp_alumno").collect()] == [(4, 1, 5)]
