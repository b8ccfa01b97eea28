"""Scalar column expressions.

Integer arithmetic stays in 64-bit integers so that means of large sums are
exact, and text parsing is strict: Spark's plain cast accepts surrounding
spaces, a plus sign and a decimal part, which an export field must not have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT_TEXT = r"^-?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    # Spark's integral division (the SQL ``div`` operator), truncating toward zero.
    return F.call_function("div", a, b)


def floor_div(a: Column | str, b: Column | str) -> Column:
    """Integer division rounded toward minus infinity; ``b`` must be positive."""
    a, b = _col(a), _col(b)
    return _div(a - F.pmod(a, b), b)


def half_up_div(total: Column | str, n: Column | str) -> Column:
    """``floor(total / n + 0.5)`` computed exactly in integers for ``n > 0``."""
    total, n = _col(total), _col(n)
    return floor_div(total * 2 + n, n * 2)


def trunc_div(total: Column | str, n: Column | str) -> Column:
    """Integer quotient truncated toward zero."""
    return _div(_col(total), _col(n))


def int_text(c: Column | str) -> Column:
    """Plain decimal text of an integral value: no spaces, minus sign only when negative."""
    return _col(c).cast("bigint").cast("string")


def normalize_kind(c: Column | str) -> Column:
    """Trim surrounding white space, collapse inner runs to one space, lower-case."""
    # Collapsing every run (leading and trailing ones too) to one space leaves at most one
    # space at each end, which trim removes.
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def strict_bigint(c: Column | str) -> Column:
    """Bigint when the text is an optional minus and decimal digits within 64 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(BIGINT_TEXT), c.try_cast("bigint"))


def strict_date(c: Column | str) -> Column:
    """Date when the text is a valid ``yyyy-MM-dd`` calendar date, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def drop_final_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def drop_final_newline(c: Column | str) -> Column:
    """Remove one line feed at the very end of a text, as left by the last line of a file."""
    c = _col(c)
    return F.when(c.endswith("\n"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def uniform_int(seed: int, stream: str, index: Column | str, span: int) -> Column:
    """A repeatable uniform integer in ``[0, span)`` from ``(seed, stream, index)``.

    The value depends only on its inputs, never on partitioning or task order.
    """
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(stream), _col(index)), F.lit(int(span)))
