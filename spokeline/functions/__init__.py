"""Column expressions: safe and strict casts, codes, ages and text rendering."""

from spokeline.functions.casts import (integer_text, safe_boolean, safe_date, safe_integer,
                                       safe_real, strict_integer, stringify)
from spokeline.functions.codes import age_days, boolean_code, prefix_code, value_code

__all__ = ["age_days", "boolean_code", "integer_text", "prefix_code", "safe_boolean",
           "safe_date", "safe_integer", "safe_real", "strict_integer", "stringify", "value_code"]
