"""The word rule that the text operators share, for columns and for Python tasks.

Letters A-Z count as lower case; a word is a run of digits, letters a-z and characters
outside ASCII.  Every other ASCII character separates words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WORD_BYTES = frozenset(string.digits + string.ascii_lowercase)
#: Maps the bytes of UTF-8 text so that only blanks stand between words.
WORD_TABLE = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).lower() in _WORD_BYTES else b if b >= 128 else 32 for b in range(256))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def word_list(text: str | None) -> list[bytes]:
    """The words of ``text`` in order, as UTF-8 bytes."""
    return (text or "").encode("utf-8", "replace").translate(WORD_TABLE).split()
