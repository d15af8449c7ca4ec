"""Scalar text and number expressions, all native Spark column functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a plain decimal number: optional minus, digits, at most one
# decimal point with a digit on at least one side.  Anything else ('N/A', 'NaN',
# 'Infinity', '1d', empty) is not a number.
NUMBER_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, width: int | None = None) -> Column:
    """Trimmed text -> double, or null when it is not a plain decimal number.

    ``width`` reads only the first ``width`` characters, so ``'2018-2019'`` at
    width 4 gives 2018.
    """
    text = clean_text(c)
    if width is not None:
        text = F.substring(text, 1, width)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def normalize_flag(c: Column | str) -> Column:
    """'Y' after trimming stays 'Y'; anything else, missing included, is 'N'."""
    return F.when(clean_text(c) == F.lit("Y"), F.lit("Y")).otherwise(F.lit("N"))


def extract_code(c: Column | str, start: int, length: int) -> Column:
    """Substring by 1-based position."""
    return F.substring(_col(c), start, length)


def find_text(c: Column | str, text: str, ignore_case: bool = False) -> Column:
    """1-based position of ``text`` in the column, 0 when absent."""
    col = _col(c)
    if ignore_case:
        return F.instr(F.lower(col), text.lower())
    return F.instr(col, text)


def short_name(c: Column | str, part: int = 1, upper: bool = False, sep: str = "-") -> Column:
    """The ``part``-th ``sep``-separated token, optionally upper-cased."""
    token = F.split_part(_col(c), F.lit(sep), F.lit(part))
    return F.upper(token) if upper else token


def pad_code(c: Column | str, width: int) -> Column:
    """Number or text -> code with leading zeros; longer values are kept whole."""
    text = _col(c).cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing white space, tabs and line breaks included; null stays null."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def unit_label(code: Column | str, name: Column | str, suffix: str | None = None) -> Column:
    """``code-name`` (or ``code-name-All`` for a subtotal), with null parts as empty text."""
    parts = [F.coalesce(clean_text(code), F.lit("")), F.lit("-"),
             F.coalesce(clean_text(name), F.lit(""))]
    if suffix:
        parts += [F.lit("-"), F.lit(suffix)]
    return F.concat(*parts)


def row_min(cols: Iterable[Column | str]) -> Column:
    """Row-wise minimum that skips nulls; null only when all are null."""
    return F.least(*[_col(c) for c in cols])


def row_sum(cols: Iterable[Column | str]) -> Column:
    """Row-wise sum that skips nulls; null only when all are null."""
    arr = F.array_compact(F.array(*[_col(c).cast("double") for c in cols]))
    return F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x))


def safe_ratio(num: Column, den: Column, guard: str = "nonzero") -> Column:
    """num / den, null when either is null or the denominator is 0 (or not positive)."""
    ok = den > 0 if guard == "positive" else den != 0
    return F.when(ok, num / den)


def relative_change(latest: Column, base: Column) -> Column:
    """(latest - base) / base; null on a missing value or a zero base."""
    return F.when(base != 0, (latest - base) / base)
