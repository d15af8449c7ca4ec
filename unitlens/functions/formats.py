"""Display text for report cells and run stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


# Format name -> prefix, decimals, suffix, and the factor a value is shown times.
FORMATS: dict[str, tuple[str, int, str, float]] = {
    "count": ("", 0, "", 1.0),
    "decimal1": ("", 1, "", 1.0),
    "decimal2": ("", 2, "", 1.0),
    "currency": ("$", 0, "", 1.0),
    "percent": ("", 0, "%", 100.0),
    "percent1": ("", 1, "%", 100.0),
}


def _shown(value: Column, fmt: str) -> Column:
    prefix, decimals, suffix, factor = FORMATS[fmt]
    # The first rounding takes away what binary fractions add, so that a half is one.
    rounded = F.round(F.round(value * factor, 9), decimals)
    body = F.concat(F.lit(prefix), F.format_number(F.abs(rounded), decimals), F.lit(suffix))
    return F.when(rounded < 0, F.concat(F.lit("-"), body)).otherwise(body)


def format_value(value: Column, fmt: Column | str, among: Sequence[str] = ("currency", "percent")) -> Column:
    """A value as its report cell shows it: digits grouped by comma, in the format named; blank when missing.

    ``fmt`` is one name of ``FORMATS``, or a column of names; ``among`` then lists
    those that occur, and any other name is a whole count.  Rounding is half away
    from zero (Spark ``round``), applied before grouping so that
    ``format_number``'s half-even rule never sees a half.
    """
    if isinstance(fmt, str):
        text = _shown(value, fmt)
    else:
        text = _shown(value, "count")
        for name in among:
            text = F.when(fmt == name, _shown(value, name)).otherwise(text)
    return F.when(value.isNull(), F.lit("")).otherwise(text)


def stamp_run(run_date: dt.date | str) -> Column:
    """The ``yyyyMMdd`` run stamp; the date is an argument so reruns repeat."""
    return F.date_format(F.lit(str(run_date)).cast("date"), "yyyyMMdd")
