"""Text-to-type conversions for landed sheet cells.

Sheet cells arrive as text with a blank cell as ``''``. The *safe* casts turn
anything that is not a clean value into NULL; the *strict* casts stop the job.
All are native Column expressions, so they stay inside whole-stage codegen.
A bare ``try_cast`` is not enough for any of them: it accepts spreadsheet day
numbers as years, rejects ``12.0`` as an integer, reads ``1.5f`` as a float and
knows no ``on``/``off``; hence the guards below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions.util import as_col

# A date: optional leading white space, a four-digit year, one or two month
# digits and one or two day digits separated by '-', '/' or '.', then a
# non-digit or the end of the text.
DATE_PATTERN = r"^\s*(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})(\D|$)"
# A decimal number: sign, digits, optional point and fraction, optional exponent.
INTEGER_TEXT_PATTERN = r"^\s*([+-]?\d+(\.\d*)?([eE][+-]?\d+)?)\s*$"
# Zero, whatever its exponent.
ZERO_TEXT_PATTERN = r"^\s*[+-]?0+(\.0*)?([eE][+-]?\d+)?\s*$"
# A plain decimal for floats: sign, digits with optional point and fraction, or
# a point and digits, optional exponent.
REAL_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Special float words, case ignored.
REAL_SPECIAL_PATTERN = r"(?i)^\s*(nan|[+-]?inf(inity)?)\s*$"
# Boolean spellings, after trimming and ignoring case.
TRUE_PATTERN = r"(?i)^\s*(t|tr|tru|true|y|ye|yes|on|1)\s*$"
FALSE_PATTERN = r"(?i)^\s*(f|fa|fal|fals|false|n|no|of|off|0)\s*$"
# A strict integer: optional outer white space, optional sign, digits only.
STRICT_INTEGER_PATTERN = r"^\s*([+-]?\d+)\s*$"


def safe_date(text) -> Column:
    """Year-month-day text to a date; NULL for anything else or an impossible day
    (year 0 included: the calendar has no such year)."""
    c = as_col(text)
    y = F.regexp_extract(c, DATE_PATTERN, 1)
    m = F.lpad(F.regexp_extract(c, DATE_PATTERN, 2), 2, "0")
    d = F.lpad(F.regexp_extract(c, DATE_PATTERN, 3), 2, "0")
    return F.when(c.rlike(DATE_PATTERN) & (y != "0000"),
                  F.concat_ws("-", y, m, d).try_cast("date")).cast("date")


def safe_integer(text) -> Column:
    """Decimal text to a 32-bit integer, halves rounded away from zero; else NULL."""
    c = as_col(text)
    body = F.regexp_extract(c, INTEGER_TEXT_PATTERN, 1)
    return F.when(c.rlike(ZERO_TEXT_PATTERN), 0).when(
        c.rlike(INTEGER_TEXT_PATTERN), body.try_cast("decimal(38,0)").try_cast("int")).cast("int")


def safe_real(text) -> Column:
    """Text to a 32-bit float.

    Exactly ``nan`` or ``''`` gives NULL; case variants of NaN and infinity give
    those values; plain decimals give the nearest float unless they overflow or
    a nonzero text rounds to zero, which give NULL; other text gives NULL.
    """
    c = as_col(text)
    value = c.try_cast("float")
    return (F.when(c == "nan", F.lit(None))
            .when(c.rlike(REAL_SPECIAL_PATTERN), value)
            .when(~c.rlike(REAL_TEXT_PATTERN), F.lit(None))
            .when(F.abs(value) == F.lit(float("inf")), F.lit(None))
            .when((value == 0) & c.rlike(r"^[^eE]*[1-9]"), F.lit(None))
            .otherwise(value)).cast("float")


def safe_boolean(text) -> Column:
    """Usual boolean spellings (t/true/y/yes/on/1 and f/false/n/no/off/0, with
    unique prefixes) to a boolean; anything else NULL."""
    c = as_col(text)
    return (F.when(c.rlike(TRUE_PATTERN), F.lit(True))
            .when(c.rlike(FALSE_PATTERN), F.lit(False))).cast("boolean")


def integer_text(text) -> Column:
    """Strict integer text to a 64-bit integer, NULL when it is not one."""
    c = as_col(text)
    return F.regexp_extract(c, STRICT_INTEGER_PATTERN, 1).try_cast("bigint")


def strict_integer(text, what: str, data_type: str = "bigint") -> Column:
    """Strict integer text to an integer; any other value fails the job.

    ``what`` names the column in the error message.
    """
    c = as_col(text)
    value = F.regexp_extract(c, STRICT_INTEGER_PATTERN, 1).try_cast(data_type)
    message = F.concat(F.lit(f"not an integer in {what}: '"),
                       F.coalesce(c, F.lit("NULL")), F.lit("'"))
    return F.when(value.isNotNull(), value).otherwise(F.raise_error(message)).cast(data_type)


def stringify(value, data_type: str) -> Column:
    """Render a typed value as the text a workbook landing produces.

    Integers in plain decimal, dates as ``YYYY-MM-DD 00:00:00``, booleans as
    ``True``/``False``, text unchanged, NULL as ``''`` (a blank cell).
    """
    c = as_col(value)
    if data_type == "date":
        text = F.concat(F.date_format(c, "yyyy-MM-dd"), F.lit(" 00:00:00"))
    elif data_type == "boolean":
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif data_type.startswith("timestamp"):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))
