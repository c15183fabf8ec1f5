"""Cast staging rows to a table's declared types and widths.

Values that do not fit become NULL and their column names are listed in
``bad_columns``; a row is never dropped here.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ivrlake.sources.schemas import TableSpec

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Accepted text forms: optional surrounding blanks around an optionally signed
# run of digits, or around a YYYY-MM-DD date.
INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DATE_PATTERN = r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_WIDTH = re.compile(r"^(char|varchar)\((\d+)\)$")


def _conform_int(c: Column, source: T.DataType) -> tuple[Column, Column]:
    if isinstance(source, T.StringType):
        digits = F.trim(c)
        ok_form = c.rlike(INT_PATTERN)
        as_long = F.when(ok_form, digits.try_cast("decimal(38,0)"))
    else:
        as_long = c.try_cast("decimal(38,0)")
    fits = as_long.isNotNull() & (as_long >= INT_MIN) & (as_long <= INT_MAX)
    value = F.when(fits, as_long.cast("int"))
    return value, c.isNotNull() & ~fits


def _conform_date(c: Column, source: T.DataType) -> tuple[Column, Column]:
    if isinstance(source, T.DateType):
        return c, F.lit(False)
    text = c.cast("string")
    parsed = F.when(text.rlike(DATE_PATTERN), F.trim(text).try_cast("date"))
    # A cast accepts out-of-range days by rejecting them; compare the round trip
    # so that only real calendar dates pass.
    real = parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == F.trim(text))
    return F.when(real, parsed), c.isNotNull() & ~real


def _conform_text(c: Column, width: int, fixed: bool) -> tuple[Column, Column]:
    text = c.cast("string")
    too_long = F.length(text) > width
    fails = text.isNotNull() & too_long & (F.length(F.rtrim(text)) > width)
    cut = F.when(too_long, F.substring(text, 1, width)).otherwise(text)
    value = F.rpad(cut, width, " ") if fixed else cut
    return F.when(~fails, value), fails


def _conform(df: DataFrame, name: str, declared: str) -> tuple[Column, Column]:
    """A column's conformed value, and whether the staged one does not fit."""
    c, source = F.col(name), df.schema[name].dataType
    if declared == "int":
        return _conform_int(c, source)
    if declared == "date":
        return _conform_date(c, source)
    m = _WIDTH.match(declared)
    if not m:
        raise ValueError(f"unsupported declared type {declared!r}")
    return _conform_text(c, int(m.group(2)), m.group(1) == "char")


def conform_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Declared columns in declared order, plus ``bad_columns`` (NULL when all fit)."""
    conformed = {name: _conform(df, name, declared) for name, declared in spec.columns}
    bad_columns = F.concat_ws(",", *[F.when(bad, F.lit(name)) for name, (_, bad) in conformed.items()])
    return df.select(*[v.alias(name) for name, (v, _) in conformed.items()], F.when(bad_columns != "", bad_columns).alias("bad_columns"))


def conform_columns(df: DataFrame, spec: TableSpec, *columns: str) -> DataFrame:
    """Conform only some columns and leave the others as staged; values that don't fit become NULL."""
    return df.withColumns({name: _conform(df, name, spec.declared(name))[0] for name in columns})
