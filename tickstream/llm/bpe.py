"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes and text.

A rank file maps byte strings to ids. The ``tokenizers`` library works on characters, so each of the
256 byte values is shown as one printable character, and the vocabulary is rewritten with them.
Decoding reverses that table to bytes first and only then reads UTF-8, because one character may be
split over several tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
CHARS_AT_ONCE = 1_000_000
"""Texts are handed to the tokenizer in slices of about this many characters, which bounds memory."""


WORDS_KNOWN = 300_000
"""Distinct words whose ids a worker remembers; it starts afresh beyond that."""
WORD_END = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=[^\W\d_])(?=[.,])")
"""Places that no token spans: before a single space or line end, and between a letter and a stop."""
LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
"""Words that the split pattern leaves whole."""


def _slices(texts: list[str]) -> Iterator[list[str]]:
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= CHARS_AT_ONCE or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with texts of about ``CHARS_AT_ONCE`` bytes, so that only their ids are held at a time."""
    size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(size):
        end = int(np.searchsorted(size, (size[start - 1] if start else 0) + CHARS_AT_ONCE)) + 1
        yield batch.slice(start, end - start)
        start = end


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    """One list of 32-bit integers for each row."""
    ends = np.cumsum([0, *map(len, rows)], dtype="i4")
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "i4"), *(row.view("i4") for row in rows)]))


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself when printable, else one from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in set(shown)]
    table = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [table[b] for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class ByteBpe:
    """A tokenizer for one rank file.

    Every way to cut a token into two known parts is a merge of that token's rank, and a piece that is
    itself a token is never cut, so the result depends on the ranks alone.
    """

    def __init__(self, ranks: dict[bytes, int]):
        from tokenizers import Tokenizer, models, pre_tokenizers

        shown = byte_characters()
        text = {token: "".join(map(shown.__getitem__, token)) for token in ranks}
        merges = [
            (text[token[:cut]], text[token[cut:]])
            for token in sorted(ranks, key=ranks.__getitem__)
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        vocabulary = {text[token]: rank for token, rank in ranks.items()}
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.model = self.tokenizer.model
        self.shown = dict(enumerate(shown))
        self.known: dict[str, bytes] = {}
        byte_of = {character: byte for byte, character in enumerate(shown)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in vocabulary.items():
            self.tokens[rank] = bytes(map(byte_of.__getitem__, token))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text.

        Texts are cut where no token can lie across, and each distinct piece is encoded once. Pieces
        are remembered up to a bound.
        """
        for some in _slices(texts):
            cut = [WORD_END.split(text) for text in some]
            new = {word for words in cut for word in words if word not in self.known}
            if len(self.known) + len(new) > WORDS_KNOWN:
                self.known.clear()
                new = {word for words in cut for word in words}
            others = []
            for word in new:
                if LETTERS.fullmatch(word):
                    tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.shown))
                    self.known[word] = np.array([token.id for token in tokens], dtype="<u4").tobytes()
                else:
                    others.append(word)
            for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, dtype="<u4").tobytes()
            for words in cut:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u4")

    def encode_spans(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text and the character span that each id covers."""
        for some in _slices(texts):
            for found in self.tokenizer.encode_batch(some, add_special_tokens=False):
                yield np.array(found.ids, dtype="<u4"), np.array(found.offsets, dtype="int32").reshape(-1, 2)

    def decode_bytes(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.asarray(ids).tolist()))


@lru_cache(maxsize=2)
def _loaded(path: str) -> ByteBpe:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    return ByteBpe(read_ranks(path))


def _shipped(spark: SparkSession, folder: str | None) -> str:
    """Send the rank file to every executor; its name there."""
    spark.sparkContext.addFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return RANK_FILE


def encode(docs: DataFrame, folder: str | None = None, offsets: bool = False) -> DataFrame:
    """``doc_id, ids, exact`` and optionally ``starts, ends`` of every row; ``folder`` holds the rank file.

    ``exact`` says that the ids decode to the very bytes of the text.

    Each row is encoded by itself, whatever its id: repeated rows give repeated results and null ids
    stay null. A null text counts as empty and has no ids. Other columns of ``docs`` are not read.
    ``starts`` and ``ends`` are character positions; the tokens of a split character share its span.
    """
    name = _shipped(docs.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(SparkFiles.get(name))
        for batch in batches:
            for part in _parts(batch):
                texts, places = part.column("text").to_pylist(), []
                if offsets:
                    found = list(bpe.encode_spans(texts))
                    ids, places = [i for i, _ in found], [[s[:, side] for _, s in found] for side in (0, 1)]
                else:
                    ids = list(bpe.encode(texts))
                exact = [bpe.decode_bytes(own) == text.encode() for own, text in zip(ids, texts)]
                columns = [part.column("doc_id"), _lists(ids), pa.array(exact, pa.bool_()), *map(_lists, places)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "exact", "starts", "ends"][: len(columns)])

    schema = "doc_id long, ids array<int>, exact boolean" + ", starts array<int>, ends array<int>" * offsets
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, text`` of rows with ``doc_id, ids``; null or no ids give an empty text.

    Bytes that are no UTF-8, as when ids were cut inside a character, become U+FFFD.
    """
    name = _shipped(encoded.sparkSession, folder)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(SparkFiles.get(name))
        for frame in frames:
            texts = [bpe.decode_bytes(() if ids is None else ids).decode("utf-8", "replace") for ids in frame["ids"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text": texts})

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")


def round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: encode every whole text, decode the ids, digest both.

    Rows are treated as by :func:`encode`. The ids are digested as little-endian 32-bit integers and
    the decoded text as bytes, both in the task that made them, so that no ids are moved.
    """
    name = _shipped(docs.sparkSession, folder)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(SparkFiles.get(name))
        for frame in frames:
            rows = [
                (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(bpe.decode_bytes(ids)).hexdigest())
                for ids in bpe.encode(frame["text"].tolist())
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"]).assign(doc_id=frame["doc_id"].values)[
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            ]

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, schema)
