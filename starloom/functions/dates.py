"""Date and time expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Calendar parts assume a UTC session (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_ts(col: str | Column) -> Column:
    """Epoch milliseconds to a timestamp instant."""
    return F.timestamp_millis(_c(col))


def epoch_ms_to_whole_second(col: str | Column) -> Column:
    """Epoch milliseconds cut to whole seconds, as a timestamp."""
    return F.timestamp_seconds(F.floor(_c(col) / 1000))


def utc_date_of_ms(col: str | Column) -> Column:
    return F.to_date(F.timestamp_millis(_c(col)))


def weekday(col: str | Column, style: str = "sunday0") -> Column:
    """Day of week in one of the numberings the warehouses use.

    ``sunday0``: Sunday = 0 .. Saturday = 6; ``monday0``: Monday = 0;
    ``sunday1``: Sunday = 1 .. Saturday = 7; ``isodow``: Monday = 1 .. Sunday = 7.
    """
    c = _c(col)
    if style == "sunday0":
        return F.dayofweek(c) - 1
    if style == "monday0":
        return F.weekday(c)
    if style == "sunday1":
        return F.dayofweek(c)
    if style == "isodow":
        return F.weekday(c) + 1
    raise ValueError(f"unknown weekday style {style!r}")


def month_text_to_date(col: str | Column) -> Column:
    """'YYYY-MM' text to the first day of that month; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}$"),
                  F.try_to_timestamp(F.concat(c, F.lit("-01")), F.lit("yyyy-MM-dd")).cast("date"))


def date_key(col: str | Column) -> Column:
    """Integer yyyyMMdd key of a date or timestamp."""
    return F.date_format(_c(col), "yyyyMMdd").cast("int")


def file_day(file_name: str | Column) -> Column:
    """The date carried in a daily file name such as log_data/2021/03/2021-03-10-events.json."""
    text = F.regexp_extract(_c(file_name), r"(\d{4}-\d{2}-\d{2})-events", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
