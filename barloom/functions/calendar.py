"""Calendar expressions: Fourier encodings, weekly availability, entity keys."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar parts and their fixed periods for the sine/cosine encodings.
FOURIER_PARTS = [("month", 12), ("day", 31), ("day_of_year", 366)]


def _part(name: str, col: Column) -> Column:
    if name == "month":
        return F.month(col)
    if name == "day":
        return F.dayofmonth(col)
    return F.dayofyear(col)


def fourier_columns(harmonics: tuple[int, ...] = (1, 2)) -> list[str]:
    names = []
    for part, _ in FOURIER_PARTS:
        names += [f"{part}_sin_{k}" for k in harmonics]
        names += [f"{part}_cos_{k}" for k in harmonics]
    return names


def fourier_terms(date_col: str | Column, harmonics: tuple[int, ...] = (1, 2)) -> list[Column]:
    """sin and cos of 2 pi k x / P for month, day of month and day of year."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    out = []
    for part, period in FOURIER_PARTS:
        x = _part(part, col).cast("double")
        out += [F.sin(F.lit(2 * math.pi * k / period) * x).alias(f"{part}_sin_{k}") for k in harmonics]
        out += [F.cos(F.lit(2 * math.pi * k / period) * x).alias(f"{part}_cos_{k}") for k in harmonics]
    return out


def weekly_available_date(date_col: str | Column) -> Column:
    """The Monday after the week's Friday, time of day kept.

    ``date + ((5 - ISO weekday) mod 7) + 3`` days; Spark's ``weekday`` counts
    Monday as 0, so the offset is ``pmod(4 - weekday, 7) + 3``.
    """
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    days = F.pmod(F.lit(4) - F.weekday(col), F.lit(7)) + 3
    return col + F.make_dt_interval(days=days)


def day_start(col: str | Column) -> Column:
    """Truncate a naive timestamp to its calendar day, staying naive."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c).cast("timestamp_ntz")


def trading_day(symbol: str, time: str) -> Column:
    """The exchange's local day of a bar, as a day-start timestamp.

    Bars are stamped in UTC with their exchange's midnight, which for exchanges east of UTC
    (``.DE``, ``.IS``) lies on the day before, so a Monday's bar can bear a Sunday. Their
    largest offset is added; in winter it overshoots midnight by an hour at most.
    """
    name = F.rtrim(F.col(symbol))
    hours = F.when(name.endswith(".DE"), 2).when(name.endswith(".IS"), 3).otherwise(0)
    return day_start(F.col(time) + F.make_dt_interval(hours=hours))


def is_weekday(col: str | Column) -> Column:
    """Monday to Friday (Spark's ``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    c = F.col(col) if isinstance(col, str) else col
    return ~F.dayofweek(c).isin(1, 7)


def entity_key(symbol_col: str, date_col: str) -> Column:
    """``SYMBOL|yyyy-MM-ddTHH:mm:ss.ffffffZ``, the store's row key."""
    return F.concat_ws("|", F.col(symbol_col),
                       F.date_format(F.col(date_col), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
