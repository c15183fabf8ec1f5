"""Reference SQL (DuckDB dialect) for the school staging jobs.

The conform queries are spelled out per declared type: integers and dates
must match their text form exactly, text longer than its width fails unless
the excess is trailing blanks, and CHAR values are blank-padded.
"""

from __future__ import annotations

# Declared columns of the six school tables, in order.
_DECLARED = {
    "alumno": [("alumno_id", "int"), ("nombre", "varchar(50)"), ("apellido", "varchar(50)"),
               ("correo", "varchar(50)"), ("telefono", "varchar(50)")],
    "bootcamp": [("bootcamp_id", "int"), ("nombre_bootcamp", "char(100)"), ("fecha_inicio", "date"),
                 ("fecha_terminacion", "date")],
    "profesor": [("profesor_id", "int"), ("nombre", "char(50)"), ("apellido", "char(50)"),
                 ("correo", "char(50)"), ("telefono", "char(50)"), ("cargo", "char(50)")],
    "modulo": [("modulo_id", "int"), ("nombre_modulo", "char(50)"), ("numero_clases", "int"),
               ("fecha_inicio", "date"), ("fecha_terminacion", "date"), ("profesor_id", "int")],
    "bootcamp_alumno": [("btc_alumn_id", "int"), ("bootcamp_id", "int"), ("alumno_id", "int")],
    "bootcamp_modulo": [("btc_mod_id", "int"), ("bootcamp_id", "int"), ("modulo_id", "int")],
}


def _int_ok(c: str) -> str:
    t = f"CAST({c} AS VARCHAR)"
    return (f"(regexp_full_match({t}, '^ *[+-]?[0-9]+ *$') AND "
            f"TRY_CAST(trim({t}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647)")


def _date_ok(c: str) -> str:
    return (f"(regexp_full_match({c}, '^ *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *$') AND "
            f"TRY_CAST(trim({c}) AS DATE) IS NOT NULL AND "
            f"strftime(TRY_CAST(trim({c}) AS DATE), '%Y-%m-%d') = trim({c}))")


def _text_ok(c: str, n: int) -> str:
    return f"(length({c}) <= {n} OR length(rtrim({c})) <= {n})"


def conform_sql(table: str) -> str:
    values, fails = [], []
    for c, t in _DECLARED[table]:
        if t == "int":
            ok = _int_ok(c)
            values.append(f"CASE WHEN {ok} THEN CAST(TRY_CAST(trim(CAST({c} AS VARCHAR)) AS HUGEINT) AS INTEGER) END AS {c}")
        elif t == "date":
            ok = _date_ok(c)
            values.append(f"CASE WHEN {ok} THEN TRY_CAST(trim({c}) AS DATE) END AS {c}")
        else:
            kind, n = t.split("(")
            n = int(n.rstrip(")"))
            ok = _text_ok(c, n)
            cut = f"substring({c}, 1, {n})"
            v = f"rpad({cut}, {n}, ' ')" if kind == "char" else cut
            values.append(f"CASE WHEN {ok} THEN {v} END AS {c}")
        fails.append(f"CASE WHEN {c} IS NOT NULL AND NOT {ok} THEN '{c}' END")
    return (f"SELECT {', '.join(values)}, NULLIF(concat_ws(',', {', '.join(fails)}), '') AS bad_columns "
            f"FROM {table}")


CONFORM_ALUMNO_SQL = conform_sql("alumno")
CONFORM_BOOTCAMP_SQL = conform_sql("bootcamp")
CONFORM_PROFESOR_SQL = conform_sql("profesor")
CONFORM_MODULO_SQL = conform_sql("modulo")
CONFORM_BOOTCAMP_ALUMNO_SQL = conform_sql("bootcamp_alumno")
CONFORM_BOOTCAMP_MODULO_SQL = conform_sql("bootcamp_modulo")

CLUSTER_BOOTCAMP_BY_START_SQL = (
    f"SELECT bootcamp_id, nombre_bootcamp, fecha_inicio, fecha_terminacion FROM ({CONFORM_BOOTCAMP_SQL})"
)
CLUSTER_MODULO_BY_START_SQL = (
    "SELECT modulo_id, nombre_modulo, numero_clases, fecha_inicio, fecha_terminacion, profesor_id "
    f"FROM ({CONFORM_MODULO_SQL})"
)
MODULO_BY_START_RANGE_SQL = (
    f"SELECT * FROM ({CLUSTER_MODULO_BY_START_SQL}) "
    "WHERE fecha_inicio BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"
)


def _pk(table: str, key: str) -> str:
    return f"SELECT {key}, count(*) AS rows FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"


PK_VIOLATIONS_ALUMNO_SQL = _pk("alumno", "alumno_id")
PK_VIOLATIONS_PROFESOR_SQL = _pk("profesor", "profesor_id")
PK_VIOLATIONS_BOOTCAMP_SQL = _pk("bootcamp", "bootcamp_id")
PK_VIOLATIONS_MODULO_SQL = _pk("modulo", "modulo_id")
PK_VIOLATIONS_BOOTCAMP_ALUMNO_SQL = _pk("bootcamp_alumno", "btc_alumn_id")
PK_VIOLATIONS_BOOTCAMP_MODULO_SQL = _pk("bootcamp_modulo", "btc_mod_id")

UNIQUE_EMAIL_ALUMNO_SQL = (
    "SELECT correo, count(*) AS rows FROM alumno WHERE correo IS NOT NULL GROUP BY correo HAVING count(*) > 1"
)
UNIQUE_EMAIL_PROFESOR_SQL = (
    "SELECT rtrim(correo) AS correo, count(*) AS rows FROM profesor WHERE correo IS NOT NULL "
    "GROUP BY rtrim(correo) HAVING count(*) > 1"
)


def _pairs(table: str, a: str, b: str) -> str:
    return (f"SELECT {a}, {b}, count(*) AS rows FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL "
            f"GROUP BY {a}, {b} HAVING count(*) > 1")


DUPLICATE_ENROLMENT_PAIRS_SQL = _pairs("bootcamp_alumno", "bootcamp_id", "alumno_id")
DUPLICATE_SYLLABUS_PAIRS_SQL = _pairs("bootcamp_modulo", "bootcamp_id", "modulo_id")

NULL_EMAIL_ALUMNO_SQL = "SELECT * FROM alumno WHERE correo IS NULL"
NULL_EMAIL_PROFESOR_SQL = "SELECT * FROM profesor WHERE correo IS NULL"


def _fk(child: str, column: str, parent: str, parent_column: str) -> str:
    return (f"SELECT * FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})")


FK_MODULO_PROFESOR_SQL = _fk("modulo", "profesor_id", "profesor", "profesor_id")
FK_ENROLMENT_BOOTCAMP_SQL = _fk("bootcamp_alumno", "bootcamp_id", "bootcamp", "bootcamp_id")
FK_ENROLMENT_ALUMNO_SQL = _fk("bootcamp_alumno", "alumno_id", "alumno", "alumno_id")
FK_SYLLABUS_BOOTCAMP_SQL = _fk("bootcamp_modulo", "bootcamp_id", "bootcamp", "bootcamp_id")
FK_SYLLABUS_MODULO_SQL = _fk("bootcamp_modulo", "modulo_id", "modulo", "modulo_id")

AUDIT_SCHOOL_TABLES_SQL = " UNION ALL ".join(
    [f"SELECT 'pk_violations_{t}' AS audit, CAST({k} AS VARCHAR) AS value, rows FROM ({_pk(t, k)})"
     for t, k in (("alumno", "alumno_id"), ("profesor", "profesor_id"), ("bootcamp", "bootcamp_id"),
                  ("modulo", "modulo_id"), ("bootcamp_alumno", "btc_alumn_id"), ("bootcamp_modulo", "btc_mod_id"))]
    + [f"SELECT 'unique_email_alumno', correo, rows FROM ({UNIQUE_EMAIL_ALUMNO_SQL})",
       f"SELECT 'unique_email_profesor', correo, rows FROM ({UNIQUE_EMAIL_PROFESOR_SQL})",
       "SELECT 'duplicate_enrolment_pairs', CAST(bootcamp_id AS VARCHAR) || ',' || CAST(alumno_id AS VARCHAR), rows "
       f"FROM ({DUPLICATE_ENROLMENT_PAIRS_SQL})",
       "SELECT 'duplicate_syllabus_pairs', CAST(bootcamp_id AS VARCHAR) || ',' || CAST(modulo_id AS VARCHAR), rows "
       f"FROM ({DUPLICATE_SYLLABUS_PAIRS_SQL})",
       f"SELECT 'null_email_alumno', CAST(alumno_id AS VARCHAR), CAST(1 AS BIGINT) FROM ({NULL_EMAIL_ALUMNO_SQL})",
       f"SELECT 'null_email_profesor', CAST(profesor_id AS VARCHAR), CAST(1 AS BIGINT) FROM ({NULL_EMAIL_PROFESOR_SQL})",
       f"SELECT 'fk_modulo_profesor', CAST(modulo_id AS VARCHAR), CAST(1 AS BIGINT) FROM ({FK_MODULO_PROFESOR_SQL})",
       f"SELECT 'fk_enrolment_bootcamp', CAST(btc_alumn_id AS VARCHAR), CAST(1 AS BIGINT) FROM ({FK_ENROLMENT_BOOTCAMP_SQL})",
       f"SELECT 'fk_enrolment_alumno', CAST(btc_alumn_id AS VARCHAR), CAST(1 AS BIGINT) FROM ({FK_ENROLMENT_ALUMNO_SQL})",
       f"SELECT 'fk_syllabus_bootcamp', CAST(btc_mod_id AS VARCHAR), CAST(1 AS BIGINT) FROM ({FK_SYLLABUS_BOOTCAMP_SQL})",
       f"SELECT 'fk_syllabus_modulo', CAST(btc_mod_id AS VARCHAR), CAST(1 AS BIGINT) FROM ({FK_SYLLABUS_MODULO_SQL})"]
)

BOOTCAMP_OVERVIEW_SQL = f"""
WITH dates AS (SELECT bootcamp_id, fecha_inicio, fecha_terminacion FROM ({conform_sql("bootcamp")})),
classes AS (SELECT modulo_id, numero_clases FROM ({conform_sql("modulo")})),
lessons AS (
  SELECT DISTINCT l.bootcamp_id, m.modulo_id, m.profesor_id FROM bootcamp_modulo l JOIN modulo m ON m.modulo_id = l.modulo_id
)
SELECT b.bootcamp_id, rtrim(b.nombre_bootcamp, ' ') AS nombre_bootcamp, d.fecha_inicio, d.fecha_terminacion,
  (SELECT count(DISTINCT e.alumno_id) FROM bootcamp_alumno e
   WHERE e.bootcamp_id = b.bootcamp_id AND e.alumno_id IN (SELECT alumno_id FROM alumno WHERE alumno_id IS NOT NULL)) AS students,
  (SELECT count(*) FROM lessons l WHERE l.bootcamp_id = b.bootcamp_id) AS units,
  (SELECT CAST(coalesce(sum(c.numero_clases), 0) AS BIGINT) FROM lessons l JOIN classes c ON c.modulo_id = l.modulo_id
   WHERE l.bootcamp_id = b.bootcamp_id) AS classes,
  (SELECT count(DISTINCT l.profesor_id) FROM lessons l
   WHERE l.bootcamp_id = b.bootcamp_id AND l.profesor_id IN (SELECT profesor_id FROM profesor)) AS teachers
FROM bootcamp b JOIN dates d ON d.bootcamp_id = b.bootcamp_id
"""
