"""Coding of customer and order attributes into model numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions.util import as_col

# Gender codes by leading capital letter: F is 0, M is 1 (case and leading spaces matter).
GENDER_PREFIX_CODES = {"F": 0, "M": 1}
# Car ownership codes by exact text: Yes is 1, No is 0.
OWNS_CAR_CODES = {"Yes": 1, "No": 0}


def prefix_code(text, codes: dict[str, int] = GENDER_PREFIX_CODES) -> Column:
    """Code by the text's prefix; the first matching prefix wins, else NULL."""
    c = as_col(text)
    out = None
    for prefix, code in codes.items():
        cond = c.startswith(prefix)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.cast("int")


def value_code(text, codes: dict[str, int] = OWNS_CAR_CODES) -> Column:
    """Code by exact text; any other value is NULL."""
    c = as_col(text)
    out = None
    for value, code in codes.items():
        cond = c == value
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.cast("int")


def age_days(dob, as_of: dt.date | str | None = None) -> Column:
    """Whole days from the birth date to the run date (not the transaction date)."""
    if as_of is None:
        as_of = dt.date.today()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.datediff(F.lit(as_of), as_col(dob)).cast("int")


def boolean_code(flag) -> Column:
    """True is 1, false is 0, NULL stays NULL."""
    return as_col(flag).cast("int")
