"""Reading integers stored as text, the way the typed post table reads them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optionally a dot followed by digits; the whole text must match.
INTEGER_TEXT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"


def integer_text(value: Column, type_name: str = "int") -> Column:
    """The integer part of ``value`` as ``type_name`` ('int' or 'bigint').

    '+4' is 4, '007' is 7 and '12.7' is 12.  Any other text ('null', empty, '1e3',
    surrounding spaces) and values out of range give NULL instead of an error.
    """
    digits = F.regexp_extract(value, INTEGER_TEXT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(type_name))
