"""Small helpers shared by the column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(value) -> Column:
    """A column name or a Column as a Column."""
    return value if isinstance(value, Column) else F.col(value)


def zoneless(moment: dt.datetime) -> Column:
    """A time without a zone as a literal. It goes through text, as a datetime
    literal is a zoned time that depends on the driver process's time zone."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")
