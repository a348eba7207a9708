"""Exact duplicates by chunk recipes: a text becomes the ordered list of its chunks' identifiers.

Texts are cut where their content says so, each distinct chunk travels once to prove that its
identifier stands for one content only, and whole documents are then compared by their short lists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.graph import spread_join

CUT_BITS = 11
"""A chunk ends after a byte in 2048, as the bytes before it decide."""
SHORTEST, LONGEST = 256, 1 << 16
ID_BYTES = 16
GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype="u4")


def normal(text: str | None) -> bytes:
    """The text in UTF-8 with every run of ASCII white space as one space; null is empty."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return b" " if raw else b""
    return b" " * raw[:1].isspace() + b" ".join(words) + b" " * raw[-1:].isspace()


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """At each byte a hash of the last 16; shorter at the start."""
    rolling = GEAR[data]
    for shift in (1, 2, 4, 8):
        rolling[shift:] = rolling[shift:] + (rolling[:-shift] << np.uint32(shift))
    return rolling


def chunks(data: bytes) -> list[bytes]:
    """Cut ``data`` where a rolling hash of the last 16 bytes is small; sizes are bounded both ways."""
    rolling = rolling_hash(np.frombuffer(data, dtype="u1"))
    ends, start = [], 0
    for end in [*(np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist(), len(data)]:
        while end - start > LONGEST:
            start += LONGEST
            ends.append(start)
        if end - start >= SHORTEST or end == len(data) > start:
            ends.append(start := end)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _identifier(chunk: bytes, seed: int, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size, salt=seed.to_bytes(8, "little")).digest()


def _verified_seed(texts: DataFrame, size: int) -> int:
    """The first seed with which no two different chunks share an identifier."""
    for seed in count():

        def run(frames: Iterator[pd.DataFrame], seed: int = seed) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found = {chunk for text in frame["text"] for chunk in chunks(normal(text))}
                yield pd.DataFrame({"id": [_identifier(c, seed, size) for c in found], "chunk": list(found)})

        distinct = texts.mapInPandas(run, "id binary, chunk binary").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return seed


def exact_duplicates(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of ``docs`` (``doc_id, text``).

    Texts are equal when they are identical after each run of ASCII white space became one space; null
    counts as empty. Of equal texts the row with the smallest id stays; rows that repeat that id with
    the same text stay with it, and rows without an id stay only where no equal text has one.
    ``group_size`` counts rows. Other columns are not read. ``id_bytes`` is the size of a chunk's
    identifier; a size that lets different chunks share one costs another pass, never a wrong result.
    """
    seed = _verified_seed(docs.select("text"), id_bytes)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [normal(text) for text in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "recipe": [b"".join(_identifier(c, seed, id_bytes) for c in chunks(text)) for text in texts],
                "digest": [hashlib.sha256(text).digest() for text in texts],
            })

    listed = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, recipe binary, digest binary").checkpoint()
    groups = listed.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return spread_join(listed, groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
