"""Column expressions shared by the jobs; all of them run inside the JVM."""

from orbweave.functions.columns import (
    drop_final_cr,
    drop_final_newline,
    floor_div,
    half_up_div,
    int_text,
    normalize_kind,
    strict_bigint,
    strict_date,
    trunc_div,
    uniform_int,
)

__all__ = [
    "drop_final_cr",
    "drop_final_newline",
    "floor_div",
    "half_up_div",
    "int_text",
    "normalize_kind",
    "strict_bigint",
    "strict_date",
    "trunc_div",
    "uniform_int",
]
