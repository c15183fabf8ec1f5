"""School staging jobs: conform, key, audit and load the six tables.

Each job takes a session and the folder holding the staging tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ivrlake.operators import conform, integrity, keys, planning
from ivrlake.plans.storage import cluster_by_date, replace_table, reset_tables
from ivrlake.sources import SCHOOL_SPECS, read_input
from ivrlake.sources.schemas import SCHOOL_LOAD_ORDER

QUARANTINE_TABLE = "school_quarantine"


def _staged(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_input(spark, base, name)


def _conformed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return conform.conform_table(_staged(spark, base, name), SCHOOL_SPECS[name])


def conform_alumno(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "alumno")


def conform_bootcamp(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "bootcamp")


def conform_profesor(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "profesor")


def conform_modulo(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "modulo")


def conform_bootcamp_alumno(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "bootcamp_alumno")


def conform_bootcamp_modulo(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "bootcamp_modulo")


def _pk(spark: SparkSession, base: str, name: str) -> DataFrame:
    return integrity.primary_key_violations(_staged(spark, base, name), SCHOOL_SPECS[name].key)


def pk_violations_alumno(spark: SparkSession, base: str) -> DataFrame:
    return _pk(spark, base, "alumno")


def pk_violations_profesor(spark: SparkSession, base: str) -> DataFrame:
    return _pk(spark, base, "profesor")


def pk_violations_bootcamp(spark: SparkSession, base: str) -> DataFrame:
    return _pk(spark, base, "bootcamp")


def pk_violations_modulo(spark: SparkSession, base: str) -> DataFrame:
    return _pk(spark, base, "modulo")


def pk_violations_bootcamp_alumno(spark: SparkSession, base: str) -> DataFrame:
    return _pk(spark, base, "bootcamp_alumno")


def pk_violations_bootcamp_modulo(spark: SparkSession, base: str) -> DataFrame:
    return _pk(spark, base, "bootcamp_modulo")


def unique_email_alumno(spark: SparkSession, base: str) -> DataFrame:
    """Student e-mails (VARCHAR: compared exactly) used by more than one row."""
    return integrity.unique_violations(_staged(spark, base, "alumno"), "correo")


def unique_email_profesor(spark: SparkSession, base: str) -> DataFrame:
    """Teacher e-mails (CHAR: trailing blanks ignored) used by more than one row."""
    return integrity.unique_violations(_staged(spark, base, "profesor"), "correo", fixed_width=True)


def duplicate_enrolment_pairs(spark: SparkSession, base: str) -> DataFrame:
    return integrity.link_duplicates(_staged(spark, base, "bootcamp_alumno"), ["bootcamp_id", "alumno_id"])


def duplicate_syllabus_pairs(spark: SparkSession, base: str) -> DataFrame:
    return integrity.link_duplicates(_staged(spark, base, "bootcamp_modulo"), ["bootcamp_id", "modulo_id"])


def null_email_alumno(spark: SparkSession, base: str) -> DataFrame:
    return integrity.not_null_violations(_staged(spark, base, "alumno"), ["correo"])


def null_email_profesor(spark: SparkSession, base: str) -> DataFrame:
    return integrity.not_null_violations(_staged(spark, base, "profesor"), ["correo"])


def _fk(spark: SparkSession, base: str, child: str, column: str) -> DataFrame:
    fk = next(f for f in SCHOOL_SPECS[child].foreign_keys if f.column == column)
    return integrity.foreign_key_violations(
        _staged(spark, base, child), _staged(spark, base, fk.parent), fk.column, fk.parent_column
    )


def fk_modulo_profesor(spark: SparkSession, base: str) -> DataFrame:
    return _fk(spark, base, "modulo", "profesor_id")


def fk_enrolment_bootcamp(spark: SparkSession, base: str) -> DataFrame:
    return _fk(spark, base, "bootcamp_alumno", "bootcamp_id")


def fk_enrolment_alumno(spark: SparkSession, base: str) -> DataFrame:
    return _fk(spark, base, "bootcamp_alumno", "alumno_id")


def fk_syllabus_bootcamp(spark: SparkSession, base: str) -> DataFrame:
    return _fk(spark, base, "bootcamp_modulo", "bootcamp_id")


def fk_syllabus_modulo(spark: SparkSession, base: str) -> DataFrame:
    return _fk(spark, base, "bootcamp_modulo", "modulo_id")


def cluster_bootcamp_by_start(spark: SparkSession, base: str) -> DataFrame:
    """Conformed courses stored in start-date order as ``bootcamp_by_start``."""
    rows = conform_bootcamp(spark, base).drop("bad_columns")
    return cluster_by_date(rows, "fecha_inicio", "bootcamp_by_start")


def cluster_modulo_by_start(spark: SparkSession, base: str) -> DataFrame:
    """Conformed course units stored in start-date order as ``modulo_by_start``."""
    rows = conform_modulo(spark, base).drop("bad_columns")
    return cluster_by_date(rows, "fecha_inicio", "modulo_by_start")


def starting_between(stored: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Rows of a date-ordered store that start within [from_date, to_date].

    The range filter is pushed into the Parquet scan, which skips files and
    row groups whose fecha_inicio statistics fall outside it.
    """
    return stored.where(F.col("fecha_inicio").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date")))


def modulo_by_start_range(
    spark: SparkSession, base: str, from_date: str = "2024-01-01", to_date: str = "2024-03-31"
) -> DataFrame:
    """Store the course units in start-date order and read those starting within the range.

    To read a store that exists, call `starting_between` on table ``modulo_by_start``.
    """
    return starting_between(cluster_modulo_by_start(spark, base), from_date, to_date)


def assign_alumno_keys(spark: SparkSession, base: str) -> DataFrame:
    rows = keys.assign_surrogate_keys(_staged(spark, base, "alumno"), "alumno_id")
    return rows.withColumn("alumno_id", F.col("alumno_id").cast("int"))


def assign_enrolment_keys(spark: SparkSession, base: str) -> DataFrame:
    rows = keys.assign_surrogate_keys(_staged(spark, base, "bootcamp_alumno"), "btc_alumn_id")
    return rows.select(*[F.col(c).cast("int").alias(c) for c in rows.columns])


def bootcamp_overview(spark: SparkSession, base: str) -> DataFrame:
    """One line per course: dates, enrolled students, units, classes and teachers."""
    courses = conform.conform_columns(_staged(spark, base, "bootcamp"), SCHOOL_SPECS["bootcamp"], "fecha_inicio", "fecha_terminacion")
    units = conform.conform_columns(_staged(spark, base, "modulo"), SCHOOL_SPECS["modulo"], "numero_clases")
    return planning.bootcamp_overview(
        courses.withColumn("nombre_bootcamp", F.rtrim("nombre_bootcamp")), _staged(spark, base, "bootcamp_alumno"),
        _staged(spark, base, "alumno"), _staged(spark, base, "bootcamp_modulo"), units, _staged(spark, base, "profesor"),
    )


def _as_text(c) -> F.Column:
    return F.col(c).cast("string")


def _pair(a: str, b: str) -> F.Column:
    return F.concat_ws(",", _as_text(a), _as_text(b))


def audit_school_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every key, uniqueness, not-null and reference violation of the six staging tables.

    One row per violation: the audit's name, the violating value as text (a
    pair as ``a,b``; the row's primary key for not-null and reference audits)
    and its row count (1 per row for not-null and reference audits).
    """
    parts = []

    def add(audit: str, df: DataFrame, value, rows) -> None:
        parts.append(df.select(F.lit(audit).alias("audit"), value.alias("value"), rows.cast("long").alias("rows")))

    for name in ("alumno", "profesor", "bootcamp", "modulo", "bootcamp_alumno", "bootcamp_modulo"):
        key = SCHOOL_SPECS[name].key
        add(f"pk_violations_{name}", _pk(spark, base, name), _as_text(key), F.col("rows"))
    add("unique_email_alumno", unique_email_alumno(spark, base), F.col("correo"), F.col("rows"))
    add("unique_email_profesor", unique_email_profesor(spark, base), F.col("correo"), F.col("rows"))
    add("duplicate_enrolment_pairs", duplicate_enrolment_pairs(spark, base), _pair("bootcamp_id", "alumno_id"), F.col("rows"))
    add("duplicate_syllabus_pairs", duplicate_syllabus_pairs(spark, base), _pair("bootcamp_id", "modulo_id"), F.col("rows"))
    add("null_email_alumno", null_email_alumno(spark, base), _as_text("alumno_id"), F.lit(1))
    add("null_email_profesor", null_email_profesor(spark, base), _as_text("profesor_id"), F.lit(1))
    for audit, child, column in (
        ("fk_modulo_profesor", "modulo", "profesor_id"),
        ("fk_enrolment_bootcamp", "bootcamp_alumno", "bootcamp_id"),
        ("fk_enrolment_alumno", "bootcamp_alumno", "alumno_id"),
        ("fk_syllabus_bootcamp", "bootcamp_modulo", "bootcamp_id"),
        ("fk_syllabus_modulo", "bootcamp_modulo", "modulo_id"),
    ):
        add(audit, _fk(spark, base, child, column), _as_text(SCHOOL_SPECS[child].key), F.lit(1))
    return reduce(DataFrame.unionByName, parts)


def _quarantine_reasons(spark: SparkSession, name: str, rows: DataFrame, loaded_parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``_reasons``: every declared rule the (conformed, keyed) row breaks."""
    spec = SCHOOL_SPECS[name]
    reasons = [F.when(F.col("bad_columns").isNotNull(), F.concat(F.lit("bad_columns:"), F.col("bad_columns")))]
    key_counts = rows.groupBy(spec.key).agg(F.count("*").alias("_key_rows"))
    out = rows.join(key_counts, rows[spec.key].eqNullSafe(key_counts[spec.key]), "left").drop(key_counts[spec.key])
    reasons.append(F.when(F.col(spec.key).isNull(), F.lit("null_key")))
    reasons.append(F.when(F.col("_key_rows") > 1, F.lit("repeated_key")))
    for c in spec.not_null:
        reasons.append(F.when(F.col(c).isNull(), F.lit(f"null_{c}")))
    drop = ["_key_rows"]
    for i, cols in enumerate(spec.unique):
        fixed = len(cols) == 1 and spec.declared(cols[0]).startswith("char")
        norm = [F.rtrim(F.col(c)) if fixed else F.col(c) for c in cols]
        tag = f"_u{i}"
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        # Rows without a value match nothing; a tag of their own deals them out over the join's tasks.
        apart = F.when(present, F.lit(0).cast("long")).otherwise(F.xxhash64(*spec.column_names))
        out = out.withColumn(tag, F.struct(*norm, apart.alias("apart")))
        counts = out.where(present).groupBy(tag).agg(F.count("*").alias(f"{tag}_rows"))
        out = out.join(counts, tag, "left")
        reasons.append(F.when(present & (F.col(f"{tag}_rows") > 1), F.lit("repeated_" + "_".join(cols))))
        drop += [tag, f"{tag}_rows"]
    for fk in spec.foreign_keys:
        parent_keys = loaded_parents[fk.parent].select(F.col(fk.parent_column).alias(f"_pk_{fk.column}")).distinct()
        out = out.join(parent_keys, out[fk.column] == parent_keys[f"_pk_{fk.column}"], "left")
        reasons.append(F.when(F.col(fk.column).isNotNull() & F.col(f"_pk_{fk.column}").isNull(), F.lit(f"dangling_{fk.column}")))
        drop.append(f"_pk_{fk.column}")
    return out.withColumn("_reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull())).drop(*drop)


def load_school_tables(spark: SparkSession, base: str) -> DataFrame:
    """Load the six staging tables into typed, keyed tables, quarantining rule breakers.

    Exact repeated staging rows count once. Keyless students and enrolments get
    new consecutive keys first. Parents are decided before children, so a
    reference is checked against the parent rows actually loaded. The typed
    tables are reset, loaded rows inserted, and quarantined rows written with
    their reasons to ``school_quarantine``; a rerun replaces everything.
    Returns one row per table with its loaded and quarantined counts.
    """
    reset_tables(spark, SCHOOL_SPECS)
    loaded: dict[str, DataFrame] = {}
    quarantined = []
    counts = []
    for name in SCHOOL_LOAD_ORDER:
        spec = SCHOOL_SPECS[name]
        staged = _staged(spark, base, name).distinct()
        if spec.assigns_keys:
            staged = keys.assign_surrogate_keys(staged, spec.key)
        conformed = conform.conform_table(staged, spec)
        judged = _quarantine_reasons(spark, name, conformed, loaded).checkpoint(eager=True)
        good = judged.where(F.size("_reasons") == 0).select(*spec.column_names)
        good.write.insertInto(name, overwrite=True)
        loaded[name] = spark.table(name)
        bad = judged.where(F.size("_reasons") > 0)
        quarantined.append(
            bad.select(
                F.lit(name).alias("table_name"),
                F.to_json(F.struct(*spec.column_names)).alias("row"),
                F.concat_ws(",", "_reasons").alias("reasons"),
            )
        )
        counts.append((name, judged))
    replace_table(reduce(DataFrame.unionByName, quarantined), QUARANTINE_TABLE)
    summary = [
        judged.agg(
            F.lit(name).alias("table_name"),
            F.count(F.when(F.size("_reasons") == 0, 1)).alias("loaded"),
            F.count(F.when(F.size("_reasons") > 0, 1)).alias("quarantined"),
        )
        for name, judged in counts
    ]
    return reduce(DataFrame.unionByName, summary)
