"""Build durations written as clock text, ``H:MM:SS[.fff]`` with hours unbounded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DURATION_REGEX = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])(?:\.([0-9]{1,3}))?\z"


def _parts(text: Column) -> tuple[Column, Column, Column, Column, Column]:
    ok = F.coalesce(text.rlike(DURATION_REGEX), F.lit(False))

    def grp(i: int) -> Column:
        return F.when(ok, F.regexp_extract(text, DURATION_REGEX, i))

    frac = F.rpad(grp(4), 3, "0")
    millis = F.when(ok, F.coalesce(F.when(grp(4) != "", frac).cast("int"), F.lit(0)))
    return (ok, grp(1).try_cast("decimal(19,0)"), grp(2).cast("int"), grp(3).cast("int"), millis)


def duration_ms(text: Column) -> Column:
    """Milliseconds of an H:MM:SS[.fff] duration; NULL for NULL or any other text."""
    ok, h, m, s, ms = _parts(text)
    total = h * F.lit(3_600_000) + m * F.lit(60_000) + s * F.lit(1000) + ms
    return F.when(ok, total.try_cast("bigint"))


def clock_number(text: Column) -> Column:
    """The duration read as the number HHMMSS.fff (hours*10000 + minutes*100 + seconds)."""
    ok, h, m, s, ms = _parts(text)
    return F.when(ok, h.cast("double") * 10000 + m * 100 + s + ms / F.lit(1000.0))
