"""Column expressions shared by the operators.  All run inside the JVM (no Python UDFs)."""

from forumlens.functions.json import decode_post_json, encode_post_json, is_json_object_text
from forumlens.functions.numbers import integer_text
from forumlens.functions.text import crosspost_target, normalize_title, tokens, url_host
from forumlens.functions.time import epoch_ms_to_date, epoch_ms_to_hour, utc_date, utc_hour_start

__all__ = [
    "decode_post_json", "encode_post_json", "is_json_object_text", "integer_text",
    "crosspost_target", "normalize_title", "tokens", "url_host",
    "epoch_ms_to_date", "epoch_ms_to_hour", "utc_date", "utc_hour_start",
]
