"""Course planning from the school's staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bootcamp_overview(
    courses: DataFrame, enrolments: DataFrame, students: DataFrame, syllabus: DataFrame, units: DataFrame, teachers: DataFrame
) -> DataFrame:
    """One line per course: dates, enrolled students, units, classes and teachers.

    ``courses`` and ``units`` are conformed rows, whose rejected dates and numbers are NULL.
    Links to missing students, units or teachers don't count, and repeated links count once.

    Pairs are made distinct before they are counted, so a course with very many
    enrolments is spread over tasks by its students.
    """
    enrolled = enrolments.select("bootcamp_id", "alumno_id").distinct().join(students.select("alumno_id").distinct(), "alumno_id", "left_semi")
    taught = syllabus.select("bootcamp_id", "modulo_id").distinct().join(units.select("modulo_id", "numero_clases", "profesor_id"), "modulo_id")
    named = taught.select("bootcamp_id", "profesor_id").distinct().join(teachers.select("profesor_id").distinct(), "profesor_id", "left_semi")
    counts = [
        enrolled.groupBy("bootcamp_id").agg(F.count("*").alias("students")),
        taught.groupBy("bootcamp_id").agg(F.count("*").alias("units"), F.sum(F.col("numero_clases").cast("long")).alias("classes")),
        named.groupBy("bootcamp_id").agg(F.count("*").alias("teachers")),
    ]
    out = courses.select("bootcamp_id", "nombre_bootcamp", "fecha_inicio", "fecha_terminacion")
    for c in counts:
        out = out.join(c, "bootcamp_id", "left")
    return out.fillna(0, ["students", "units", "classes", "teachers"])
