"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from ivrlake.functions.columns import (
    CLEAN_INTEGER_SENTINEL,
    clean_integer,
    clean_integers,
    clock_hours_between,
    clock_seconds_between,
    date_id,
    elapsed_seconds,
    lookup_flag,
    masiva_flag,
    register_clean_integer,
    round_half_away,
    vdn_group,
    whole_hours_between,
)

__all__ = [
    "CLEAN_INTEGER_SENTINEL", "clean_integer", "clean_integers", "clock_hours_between",
    "clock_seconds_between", "date_id",
    "elapsed_seconds", "lookup_flag", "masiva_flag", "register_clean_integer",
    "round_half_away", "vdn_group", "whole_hours_between",
]
