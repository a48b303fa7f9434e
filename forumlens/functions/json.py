"""JSON encoding and decoding of post messages with Spark's built-in JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.schemas import POST_FIELDS

_CORRUPT = "_corrupt_record"

_DECODE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in POST_FIELDS] + [T.StructField(_CORRUPT, T.StringType())]
)

# Strict reading: JSON text only.  Members are matched by exact name; a number read into a
# string field keeps its digits; when a name repeats, the last value wins.
_DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
}


def is_json_object_text(value: Column) -> Column:
    """True when ``value`` is exactly one complete JSON object.

    A JSON reader stops at the end of the first value and ignores what follows.  Here the text
    becomes a member of an outer object, whose last member is read only if nothing is left over
    but further members.  These would break an array, so the text must also be the only item of one.
    """
    outer = F.concat(F.lit('{"value":'), value, F.lit(',"end":1}'))
    read = F.from_json(outer, "value string, end int", {
        "allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowNonNumericNumbers": "false"})
    items = F.json_array_length(F.concat(F.lit("["), value, F.lit("]")))
    return (value.rlike(r"^\s*\{") & F.coalesce(read["end"] == 1, F.lit(False))
            & F.coalesce(items == 1, F.lit(False)))


def decode_post_json(value: Column) -> Column:
    """Decode a message value into a struct of the eight post fields plus ``corrupt``.

    ``corrupt`` is true when the value is non-empty text that is not one complete JSON
    object (truncated text, an array, a scalar, trailing junk); the fields are then NULL.
    An empty or NULL value gives NULL fields and ``corrupt`` false.
    """
    parsed = F.from_json(value, _DECODE_SCHEMA, _DECODE_OPTIONS)
    empty = value.isNull() | (value == "")
    corrupt = (~empty) & (
        parsed.isNull() | parsed[_CORRUPT].isNotNull() | ~is_json_object_text(value)
    )
    fields = [F.when(~corrupt, parsed[f]).alias(f) for f in POST_FIELDS]
    return F.struct(*fields, F.coalesce(corrupt, F.lit(False)).alias("corrupt"))


def json_member(value: Column, name: str) -> Column:
    """The member ``name`` (exact case) of a JSON object as text; NULL where it is absent or null."""
    schema = T.StructType([T.StructField(name, T.StringType())])
    options = {k: v for k, v in _DECODE_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    return F.from_json(value, schema, options)[name]


def encode_post_json(*fields: str) -> Column:
    """Encode string columns as one JSON object; NULL columns are left out."""
    names = list(fields) if fields else POST_FIELDS
    return F.to_json(F.struct(*[F.col(f) for f in names]))
