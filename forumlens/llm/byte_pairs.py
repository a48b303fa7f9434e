"""Encode texts to byte-level BPE tokens and back, exactly, by joining encoded halves.

A long text is cut in half until the parts are short; each part is encoded alone, and
neighbours are joined.  At a join the tokens near the cut may differ from those of the whole
text.  The window around the cut therefore grows on both sides to a place where a blank or
line end follows another kind of character: no pre-token of the split pattern ever spans such a
place, whatever stands around it, so the tokens outside the window are final and only the
window is encoded again.  Joining is associative, so parts may be cut anywhere.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlens.session import pickle_package_by_value

#: The pattern that cuts a text into pre-tokens; it belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded in one piece.
LEAF_CHARS = 16_384
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: A worker hands on its results when they reach this many bytes.
PART_BYTES = 1 << 20


class BytePairCodec:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file (lines of base64 token and rank)."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens: list[bytes] = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token
        self.widths = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self.leaf_chars = leaf_chars

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The encoder; decoding does without it."""
        table = {token: rank for rank, token in enumerate(self.tokens) if token}
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``."""
        if len(text) <= self.leaf_chars:
            return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of ``text`` from the ids of its parts before and from ``middle``."""
        width, start, end = 32, None, None
        while start is None or end is None:
            width *= 2
            low, high = max(0, middle - width), min(len(text), middle + width)
            if start is None:
                cuts = [m.start() for m in SAFE_CUT.finditer(text, low, middle)]
                start = max((c for c in cuts if low < c < middle), default=0 if low == 0 else None)
            if end is None:
                cut = SAFE_CUT.search(text, middle + 1, high)
                end = cut.start() if cut and cut.start() < high else len(text) if high == len(text) else None
        kept = left[:len(left) - self.count(left[::-1], len(text[start:middle].encode()))]
        rest = right[self.count(right, len(text[middle:end].encode())):]
        return np.concatenate([kept, self.encoding.encode_to_numpy(text[start:end], disallowed_special=()).astype("<u4", copy=False), rest])

    def count(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first ``ids`` make up ``n_bytes`` bytes."""
        return int(np.searchsorted(np.cumsum(self.widths[ids[:n_bytes]]), n_bytes)) + 1 if n_bytes else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def in_parts(rows: Iterable[bytes], part_bytes: int = PART_BYTES) -> Iterator[pa.Array]:
    """``rows`` in their order as several arrays, so that few of them are held at once."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row)
        if size >= part_bytes:
            yield pa.array(part, pa.binary())
            part, size = [], 0
    if part:
        yield pa.array(part, pa.binary())


def encode_column(text: Column, ranks: bytes, leaf_chars: int = LEAF_CHARS) -> Column:
    """The token ids of ``text`` as binary: unsigned 32-bit integers, lowest byte first.

    ``ranks`` is the content of a rank file.  NULL and empty texts give no tokens.  Special
    tokens aren't recognised: their strings are ordinary text.
    """
    pickle_package_by_value()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(ranks, leaf_chars)
        for texts in batches:
            yield from in_parts(codec.encode(t.as_py() or "").tobytes() for t in texts)

    return encode(text)


def checked_parts(texts: Iterable[str | None], codec: BytePairCodec, part_bytes: int = PART_BYTES) -> Iterator[pd.DataFrame]:
    """The ids of ``texts`` and whether they decode to them, as several frames, so that few rows are held at once."""
    def frame(rows: list[tuple[bytes, bool]]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["ids", "decodes"]).astype({"decodes": bool})

    part, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        ids = codec.encode(text)
        part.append((ids.tobytes(), codec.decode(ids) == text.encode()))
        size += ids.nbytes
        if size >= part_bytes:
            yield frame(part)
            part, size = [], 0
    if part:
        yield frame(part)


def checked_tokens(text: Column, ranks: bytes, leaf_chars: int = LEAF_CHARS) -> Column:
    """Struct (ids, decodes): what :func:`encode_column` gives, and whether it decodes to ``text``.

    Both directions share one Python worker and one set of ranks, so that a task holds the vocabulary once.
    """
    pickle_package_by_value()

    @F.pandas_udf("ids binary, decodes boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = BytePairCodec(ranks, leaf_chars)
        for texts in batches:
            yield from checked_parts(texts, codec)

    return encode(text)


def decode_column(ids: Column, ranks: bytes) -> Column:
    """The bytes that a column made by :func:`encode_column` stands for; NULL gives none."""
    pickle_package_by_value()

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(ranks)
        for rows in batches:
            yield from in_parts(codec.decode(np.frombuffer(ids.as_py() or b"", dtype="<u4")) for ids in rows)

    return decode(ids)
