"""Text expressions: tokenizing, blank handling, integer parsing, full names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_RUN = r"\s+"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(col: str | Column, lowercase: bool = False) -> Column:
    """Split on runs of white space and drop empty tokens (leading blanks make one)."""
    c = _c(col)
    if lowercase:
        c = F.lower(c)
    return F.filter(F.split(c, WHITESPACE_RUN), lambda t: t != "")


def blank_to_null(col: str | Column) -> Column:
    """Empty or all-blank text becomes NULL."""
    c = _c(col)
    return F.when(~c.rlike(r"^\s*$"), c)


def as_int(col: str | Column) -> Column:
    """Text to int, NULL when it is not an integer (no error in ANSI mode)."""
    return _c(col).try_cast("int")


def digits_to_int(col: str | Column) -> Column:
    """Text made only of digits to int; anything else (or overflow) is NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def full_name(first: str | Column, last: str | Column) -> Column:
    """'first last', NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))
