"""Fill-in-the-middle: cut documents in three and put the middle last, so that a model learns to fill gaps.

Texts stay UTF-8 bytes throughout. Where code points and bytes must be matched, only the characters of
more than one byte are indexed; everything between them is plain arithmetic.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
PERCENT_CUT, PERCENT_SUFFIX_FIRST = 90, 20
BYTES_AT_ONCE = 1 << 20


class CharacterIndex:
    """Where a text's characters of more than one byte lie, and how many extra bytes they add up to."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        first = data[self.starts]
        self.extra = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.characters = self.starts - self.extra[:-1]

    def to_characters(self, at: int) -> int:
        """The number of code points before byte ``at``, which must start a character."""
        return int(at - self.extra[np.searchsorted(self.starts, at)])

    def to_bytes(self, at: int) -> int:
        """The byte at which code point ``at`` starts."""
        return int(at + self.extra[np.searchsorted(self.characters, at)])


def _word_starts(data: np.ndarray, start: int) -> np.ndarray:
    """Marks within one block the bytes that start a run of A-Z and a-z or any other character."""
    block = data[max(start - 1, 0) : start + BYTES_AT_ONCE]
    letter = (block | 0x20) - np.uint8(ord("a")) < 26
    starts = (block & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts[1:] if start else starts


class Words:
    """The units of a text when cuts do not split words: runs of ASCII letters, and single other characters."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.before = np.cumsum([0] + [np.count_nonzero(_word_starts(data, at)) for at in range(0, len(data), BYTES_AT_ONCE)])
        self.count = int(self.before[-1])

    def byte(self, unit: int) -> int:
        """The byte at which a unit starts; the text's size for the number of units."""
        if unit == self.count:
            return len(self.data)
        block = int(np.searchsorted(self.before, unit, side="right")) - 1
        return block * BYTES_AT_ONCE + int(np.flatnonzero(_word_starts(self.data, block * BYTES_AT_ONCE))[unit - self.before[block]])


def _infilled(doc_id: int | None, text: bytes, words: bool, salt: str, percent_cut: int, percent_suffix_first: int) -> tuple:
    """``output, form, n, prefix_chars, middle_chars`` of one text."""
    data = np.frombuffer(text, dtype="u1")
    index = CharacterIndex(data)
    units = Words(data) if words else None
    n = units.count if words else index.to_characters(len(data))
    digest = hashlib.sha256(f"{salt}{'' if doc_id is None else doc_id}".encode()).digest()
    one, other, cut, order = struct.unpack(">4I", digest[:16])
    if not text or cut % 100 >= percent_cut or any(mark in text for mark in MARKS):
        return text, "plain", n, None, None
    first, second = (units.byte(at) if words else index.to_bytes(at) for at in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    p, s, m = MARKS
    suffix_first = order % 100 < percent_suffix_first
    output = b"".join((s, suffix, p, prefix, m, middle) if suffix_first else (p, prefix, s, suffix, m, middle))
    ends = index.to_characters(first), index.to_characters(second)
    return output, "spm" if suffix_first else "psm", n, ends[0], ends[1] - ends[0]


def infill(
    docs: DataFrame, words: bool = True, salt: str = "1:", percent_cut: int = PERCENT_CUT, percent_suffix_first: int = PERCENT_SUFFIX_FIRST
) -> DataFrame:
    """``doc_id, output, form, n, prefix_chars, middle_chars`` of every row of ``docs`` (``doc_id, text``).

    A text of ``n`` units is cut at two of its ``n + 1`` places, drawn by a hash of ``salt`` and the id,
    and rearranged: ``psm`` is prefix, suffix, middle, ``spm`` suffix, prefix, middle, each part after
    its mark. Units are runs of ASCII letters and single other characters, or with ``words=False`` single
    characters. ``percent_cut`` of the documents are cut, and ``percent_suffix_first`` of those are
    ``spm``. The rest stay as they are (``plain``, no lengths), as do empty texts and texts that hold a mark.

    A null text counts as empty and a null id as an empty one. Each row is treated by itself, so repeated
    rows give repeated results; other columns are not read.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = [None if pd.isna(i) else int(i) for i in frame["doc_id"]]
            rows = [_infilled(i, text, words, salt, percent_cut, percent_suffix_first) for i, text in zip(ids, frame["text"])]
            found = pd.DataFrame(rows, columns=["output", "form", "n", "prefix_chars", "middle_chars"])
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"}).assign(doc_id=frame["doc_id"].values)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.mapInPandas(run, "doc_id long, output binary, form string, n long, prefix_chars long, middle_chars long")
    return found.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that was cut, from what :func:`infill` made of it."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
