"""Declared schemas of the inputs and of the typed school tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


IVR_CALLS = _struct(
    ("ivr_id", D), ("phone_number", S), ("ivr_result", S), ("vdn_label", S),
    ("start_date", TS), ("end_date", TS), ("customer_segment", S), ("ivr_language", S),
    ("steps_module", L), ("module_aggregation", S),
)
IVR_MODULES = _struct(
    ("ivr_id", D), ("module_sequece", L), ("module_name", S), ("module_duration", L),
    ("module_result", S),
)
IVR_STEPS = _struct(
    ("ivr_id", D), ("module_sequece", L), ("step_sequence", L), ("step_name", S),
    ("step_result", S), ("step_description_error", S), ("document_type", S),
    ("document_identification", S), ("customer_phone", S), ("billing_account_id", S),
)

# Staging extracts of the school tables, before typing.
ALUMNO = _struct(("alumno_id", L), ("nombre", S), ("apellido", S), ("correo", S), ("telefono", S))
PROFESOR = _struct(
    ("profesor_id", L), ("nombre", S), ("apellido", S), ("correo", S), ("telefono", S), ("cargo", S)
)
BOOTCAMP = _struct(("bootcamp_id", L), ("nombre_bootcamp", S), ("fecha_inicio", S), ("fecha_terminacion", S))
MODULO = _struct(
    ("modulo_id", L), ("nombre_modulo", S), ("numero_clases", S), ("fecha_inicio", S),
    ("fecha_terminacion", S), ("profesor_id", L),
)
BOOTCAMP_ALUMNO = _struct(("btc_alumn_id", L), ("bootcamp_id", L), ("alumno_id", L))
BOOTCAMP_MODULO = _struct(("btc_mod_id", L), ("bootcamp_id", L), ("modulo_id", L))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "ivr_calls": IVR_CALLS,
    "ivr_modules": IVR_MODULES,
    "ivr_steps": IVR_STEPS,
    "alumno": ALUMNO,
    "profesor": PROFESOR,
    "bootcamp": BOOTCAMP,
    "modulo": MODULO,
    "bootcamp_alumno": BOOTCAMP_ALUMNO,
    "bootcamp_modulo": BOOTCAMP_MODULO,
}


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A typed school table: declared column types, key and rules.

    ``columns`` holds (name, declared type) pairs where the type is one of
    ``int``, ``date``, ``varchar(n)`` or ``char(n)``.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    key: str
    unique: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    date_index: str | None = None
    assigns_keys: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def declared(self, column: str) -> str:
        return dict(self.columns)[column]


# The six school tables: declared columns and widths, primary key, unique,
# not-null and foreign-key rules, and the indexed date column.
SCHOOL_SPECS: dict[str, TableSpec] = {
    "alumno": TableSpec(
        "alumno",
        (("alumno_id", "int"), ("nombre", "varchar(50)"), ("apellido", "varchar(50)"),
         ("correo", "varchar(50)"), ("telefono", "varchar(50)")),
        key="alumno_id", unique=(("correo",),), not_null=("correo",), assigns_keys=True,
    ),
    "bootcamp": TableSpec(
        "bootcamp",
        (("bootcamp_id", "int"), ("nombre_bootcamp", "char(100)"), ("fecha_inicio", "date"),
         ("fecha_terminacion", "date")),
        key="bootcamp_id", date_index="fecha_inicio",
    ),
    "profesor": TableSpec(
        "profesor",
        (("profesor_id", "int"), ("nombre", "char(50)"), ("apellido", "char(50)"),
         ("correo", "char(50)"), ("telefono", "char(50)"), ("cargo", "char(50)")),
        key="profesor_id", unique=(("correo",),), not_null=("correo",),
    ),
    "modulo": TableSpec(
        "modulo",
        (("modulo_id", "int"), ("nombre_modulo", "char(50)"), ("numero_clases", "int"),
         ("fecha_inicio", "date"), ("fecha_terminacion", "date"), ("profesor_id", "int")),
        key="modulo_id", foreign_keys=(ForeignKey("profesor_id", "profesor", "profesor_id"),),
        date_index="fecha_inicio",
    ),
    "bootcamp_alumno": TableSpec(
        "bootcamp_alumno",
        (("btc_alumn_id", "int"), ("bootcamp_id", "int"), ("alumno_id", "int")),
        key="btc_alumn_id", unique=(("bootcamp_id", "alumno_id"),),
        foreign_keys=(ForeignKey("bootcamp_id", "bootcamp", "bootcamp_id"),
                      ForeignKey("alumno_id", "alumno", "alumno_id")),
        assigns_keys=True,
    ),
    "bootcamp_modulo": TableSpec(
        "bootcamp_modulo",
        (("btc_mod_id", "int"), ("bootcamp_id", "int"), ("modulo_id", "int")),
        key="btc_mod_id", unique=(("bootcamp_id", "modulo_id"),),
        foreign_keys=(ForeignKey("bootcamp_id", "bootcamp", "bootcamp_id"),
                      ForeignKey("modulo_id", "modulo", "modulo_id")),
    ),
}

# Parents before children: the order in which tables are created and loaded.
SCHOOL_LOAD_ORDER = ("profesor", "bootcamp", "alumno", "modulo", "bootcamp_alumno", "bootcamp_modulo")
