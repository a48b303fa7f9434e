"""Text expressions: word tokens, title normalization, link hosts and crosspost targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything that is not a Unicode letter or number separates words.
_NON_WORD = r"[^\p{L}\p{N}]+"

# A link to another post on the forum: https://forum.example/c/NAME/comments/ID/...
CROSSPOST_PATTERN = r"^https://forum\.example/c/[^/]+/comments/([^/]+)/"


def tokens(text: Column) -> Column:
    """Lower-cased words of ``text``: split at every non letter/number, empties dropped."""
    return F.array_remove(F.split(F.lower(text), _NON_WORD, -1), "")


def normalize_title(title: Column) -> Column:
    """Lower-case, trim white space at both ends and collapse inner runs to one space."""
    collapsed = F.regexp_replace(F.lower(title), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def url_host(url: Column) -> Column:
    """Host of a link: text after the first '://' up to '/', '?', '#' or ':'; lower-cased.

    NULL when the url has no '://' or the host part is empty.
    """
    host = F.lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#:]*)", 1))
    return F.when(F.instr(url, "://") > 0, F.when(host != "", host))


def crosspost_target(url: Column) -> Column:
    """The post id a forum permalink points at, or NULL when ``url`` is not such a link."""
    target = F.regexp_extract(url, CROSSPOST_PATTERN, 1)
    return F.when(target != "", target)
