"""Exact parsing of numeric text into decimals and integers.

``try_cast`` to double accepts ``NaN``, ``inf`` and ``1d``; the jobs want only
finite decimal text, so every parse is guarded by a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import lit_sql, seldom_sql, trim_ws_sql

# Finite decimal text: optional sign, digits with an optional point (or a leading point), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_WIDE = "decimal(38,10)"
# Text that a cast to the wide type reads exactly.
_PLAIN_NUMBER = r"^[+-]?[0-9]{1,28}(\.[0-9]{1,10})?\z"
_SIGNED_DIGITS = r"^([+-]?[0-9]*\.?[0-9]{0,10})[0-9]*$"


def is_number_sql(x: str) -> str:
    """True when the trimmed text is a finite decimal number; NULL text gives NULL."""
    return f"({x} RLIKE {lit_sql(_PLAIN_NUMBER)} OR {trim_ws_sql(x)} RLIKE {lit_sql(NUMBER_PATTERN)})"


def _without_exponent(t: str) -> str:
    """Number text with its digits moved by the exponent, if it has one. Beyond 80 places it is 0 or fits nowhere."""
    part = lambda pattern: f"regexp_extract({t}, {lit_sql(pattern)}, 1)"
    whole, fraction = part(r"^[+-]?([0-9]*)"), part(r"^[+-]?[0-9]*\.?([0-9]*)")
    moved = f"greatest(-80, least(80, try_cast({part('[eE]([+-]?[0-9]+)$')} AS decimal(38,0))))"
    point, digits = f"CAST(length({whole}) + {moved} AS int)", f"concat({whole}, {fraction})"
    return (f"CASE WHEN {t} RLIKE '[eE]' THEN concat({part('^([+-]?)')}, CASE WHEN {point} <= 0 THEN "
            f"concat('0.', repeat('0', -({point})), {digits}) ELSE concat(rpad(substring({digits}, 1, {point}), {point}, '0'), "
            f"'.', substring({digits}, {point} + 1)) END) ELSE {t} END")


def parse_decimal_sql(x: str, scale: int | None = None, precision: int = 38) -> str:
    """Value of numeric text, NULL when it is not a number or does not fit.

    Digits beyond the tenth decimal are cut, never rounded, so a later truncation or rounding
    to fewer places gives what the full text would. With ``scale`` the value is rounded half up.
    """
    def parsed(x: str) -> str:
        t = trim_ws_sql(x)
        cut = f"regexp_replace({_without_exponent(t)}, {lit_sql(_SIGNED_DIGITS)}, '$1')"
        return f"CASE WHEN {t} RLIKE {lit_sql(NUMBER_PATTERN)} THEN try_cast({cut} AS {_WIDE}) END"

    wide = f"CASE WHEN {x} RLIKE {lit_sql(_PLAIN_NUMBER)} THEN try_cast({x} AS {_WIDE}) ELSE {seldom_sql(x, parsed)} END"
    if scale is None:
        return wide
    return f"try_cast(round({wide}, {scale}) AS decimal({precision},{scale}))"


def parse_truncated_int_sql(x: str) -> str:
    """Numeric text truncated toward zero to a long, NULL when not a number or out of range."""
    return f"try_cast({parse_decimal_sql(x)} AS bigint)"


def is_number(c: str) -> Column:
    return F.expr(is_number_sql(c))


def parse_decimal(c: str, scale: int | None = None, precision: int = 38) -> Column:
    return F.expr(parse_decimal_sql(c, scale, precision))


def parse_truncated_int(c: str) -> Column:
    return F.expr(parse_truncated_int_sql(c))
