"""Matches of a pattern in a text column, with their places, by SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


#: Matches of a text that are placed together.
BLOCK = 100


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` has it several times or in a loop."""
    return F.transform(F.array(value), use)[0]


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find_spans(text: Column, kind: str, pattern: str, gate: Column | None = None,
               valid: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost non-overlapping matches of ``pattern``, in order.

    A span has its kind, [start, end) in code points, its text, and the text between it and the
    match before.  ``gate`` is a cheap test that all texts with a match pass; ``valid`` drops
    matches by their text.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(between, matches, lambda b, m: F.struct(b.alias("before"), m.alias("value")))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["before"])
        end = start + F.coalesce(F.char_length(piece["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value"),
                        F.right(piece["before"], F.lit(40)).alias("before"))
        found = piece["value"].isNotNull()
        if valid is not None:
            found = found & valid(piece["value"])
        return F.struct(end.alias("at"), F.when(found, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def block_spans(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), no_spans().alias("spans")), step, lambda s: s["spans"])

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, p: n + F.char_length(p["before"]) + F.coalesce(F.char_length(p["value"]), F.lit(0)))

    def spans_of(all_pieces: Column) -> Column:
        """Each step of an aggregate copies what was found before, so long lists are worked on block by block."""
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(all_pieces) - 1) / BLOCK).cast("int")),
                             lambda k: F.slice(all_pieces, k * BLOCK + 1, F.lit(BLOCK)))
        starts = F.aggregate(F.transform(blocks, length), F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(starts) - 1), block_spans))

    spans = once(pieces, lambda p: F.when(F.size(p) <= BLOCK, block_spans(p, F.lit(0))).otherwise(spans_of(p)))
    return spans if gate is None else F.when(gate, spans).otherwise(no_spans())


def span_names(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_overlap(spans: Column, taken: Column) -> Column:
    """``spans`` that share no character with any of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (s["start"] < t["end"]) & (t["start"] < s["end"])))
