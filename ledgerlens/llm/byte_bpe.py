"""Byte-level BPE: encode texts to token ids with the ``tokenizers`` library, and back.

A byte-level vocabulary writes each byte as one printable character. Texts are first cut
by the split pattern, and every piece is encoded by itself. Natural text repeats most of
its pieces, so each task remembers the ids of short ones.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

# How the public byte-level vocabularies split text before encoding it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED_PIECES = 200_000
REMEMBERED_LENGTH = 48


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is printable Latin-1, else
    the next one from code point 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    spare = {b: chr(256 + i) for i, b in enumerate(others)}
    return [chr(b) if b in printable else spare[b] for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``: what earlier merges leave of it."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """A tokenizer for single pieces, as the library stores it."""
    written = byte_characters()
    spell = lambda token: "".join(written[b] for b in token)
    merges = [tuple(map(spell, _halves(t, ranks))) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    tokenizer = Tokenizer(models.BPE({spell(t): r for t, r in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer.to_str()


class PieceEncoder(dict):
    """Maps a piece of text to its ids, packed as little-endian 32-bit numbers."""

    def __init__(self, stored: str) -> None:
        self.tokenizer = Tokenizer.from_str(stored)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(2)
def _encoder(stored: str) -> PieceEncoder:
    return PieceEncoder(stored)


@lru_cache(2)
def _token_bytes(stored: str) -> list[bytes]:
    """The bytes of every token id, from the vocabulary's characters."""
    values = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = Tokenizer.from_str(stored).get_vocab()
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(values[c] for c in token)
    return table


def token_offsets(text: str, ids: bytes, table: list[bytes]) -> np.ndarray:
    """The character in which each token begins. Tokens that split a character between
    them all point to it."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    sizes = np.array([len(table[i]) for i in np.frombuffer(ids, "<u4").tolist()], np.int64)
    return character[np.cumsum(sizes) - sizes].astype(np.int32)


def encode(docs: DataFrame, ranks_path: str, offsets: bool = False) -> DataFrame:
    """Encode whole texts without special tokens; their names in a text are plain text.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, ids (packed little-endian 32-bit numbers) and, on request, offsets (the
    character in which each token begins). A null or empty text has no tokens."""
    stored = tokenizer_json(read_ranks(ranks_path))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = _encoder(stored), regex.compile(SPLIT_PATTERN).findall
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = [b"".join(map(encoder.__getitem__, split(t))) for t in texts]
                columns = {"doc_id": part.column(0), "ids": pa.array(ids, pa.binary())}
                if offsets:
                    table = _token_bytes(stored)
                    columns["offsets"] = pa.array([token_offsets(t, i, table) for t, i in zip(texts, ids)],
                                                  pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(scan, "doc_id long, ids binary" + ", offsets array<int>" * offsets)


def token_counts(text: Column, ranks_path: str) -> Column:
    """The number of tokens that ``encode`` makes of each text; null has none."""
    stored = tokenizer_json(read_ranks(ranks_path))

    def count(texts: pa.Array) -> pa.Array:
        encoder, split = _encoder(stored), regex.compile(SPLIT_PATTERN).findall
        return pa.array([sum(len(encoder[piece]) for piece in split(t.as_py() or "")) // 4 for t in texts], pa.int64())

    return F.arrow_udf(count, "long")(text)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Turn ids back into the bytes they stand for: doc_id, ids and decoded (binary, since
    ids cut from a longer text can begin or end inside a character). Null ids stay null."""
    stored = tokenizer_json(read_ranks(ranks_path))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(stored)
        for batch in batches:
            decoded = [None if ids is None else b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                       for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(decoded, pa.binary())],
                                             names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(scan, "doc_id long, ids binary, decoded binary")


def round_trip_report(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the decoded text."""
    return decode(encode(docs, ranks_path), ranks_path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
