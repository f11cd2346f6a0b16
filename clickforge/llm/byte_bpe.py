"""Byte-level BPE tokens from a file of ranks, by a sentencepiece model made from it.

A rank file lists the bytes of every token in the order of its merges.  Each byte is mapped to
one character, so that every token becomes a piece of text, and its score is its negative
rank.  A sentencepiece BPE model of these pieces, with no normalisation, then applies the same
merges in the same order.  Texts are first split into pre-tokens by a pattern; each distinct
piece of text is encoded once in a task.  Decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from clickforge.workspace import ship_package

#: English contractions, then runs of letters, numbers and other characters with one space
#: before them, then white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space and what follows it.  The four characters excepted aren't white space to SPLIT.
_PIECES = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]++|[^\S\x1c-\x1f]++").findall
#: Distinct pieces that a task remembers before it starts afresh.
REMEMBERED = 200_000
_FIRST_CHARACTER = 0x100  # of the 256 characters that stand for bytes


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file (base64 text and rank on each line), by rank."""
    lines = spark.read.text(path).where("value <> ''").collect()
    pairs = sorted((int(rank), base64.b64decode(token))
                   for token, rank in (line[0].split() for line in lines))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"{path} doesn't number its tokens from 0 without gaps")
    return [token for _, token in pairs]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""

    def whole(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return whole(number << 3 | 2) + whole(len(value)) + value
    if isinstance(value, float):
        return whole(number << 3 | 5) + struct.pack("<f", value)
    return whole(number << 3) + whole(value)


_CHARACTERS = {b: _FIRST_CHARACTER + b for b in range(256)}


def _as_text(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTERS)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks of ``tokens``."""
    pieces = [_field(1, _field(1, _as_text(t).encode()) + _field(2, float(-rank)))
              for rank, t in enumerate(tokens)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*pieces, unknown, _field(2, trainer), _field(3, normaliser)])


class Encoder:
    """Encodes texts by the ranks of ``tokens``.

    The pattern never joins white space to what stands before it, so texts are cut there
    first, and the ids of each distinct piece are remembered.
    """

    def __init__(self, tokens: list[bytes], split: str = SPLIT) -> None:
        self.whole = {t: rank for rank, t in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.pre_tokens = regex.compile(split).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        pieces = [_PIECES(text) for text in texts]
        new = {piece for some in pieces for piece in some if piece not in self.known}
        if new:
            if len(self.known) > REMEMBERED:
                self.known = {}
                new = set().union(*pieces)
            self._learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, some)), np.int32)
                for some in pieces]

    def _learn(self, pieces: list[str]) -> None:
        parts = [[t.encode() for t in self.pre_tokens(piece)] for piece in pieces]
        ids = {t: self.whole[t].to_bytes(4, "little") for some in parts for t in some
               if t in self.whole}
        rest = list({t for some in parts for t in some if t not in ids})
        merged = self.model.encode([_as_text(t) for t in rest])
        ids |= {t: np.array(m, np.int32).tobytes() for t, m in zip(rest, merged, strict=True)}
        self.known.update(zip(pieces, (b"".join(map(ids.__getitem__, some)) for some in parts),
                              strict=True))


class Decoder:
    """Turns ids back into the bytes of their tokens."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size

    def decode(self, lists: pa.ListArray) -> list[bytes]:
        """The bytes of each list of ids (null: none)."""
        ids = lists.flatten().to_numpy()
        size = self.size[ids]
        end = np.cumsum(size)
        total = int(end[-1]) if len(end) else 0
        data = self.data[np.arange(total) + np.repeat(self.start[ids] - end + size, size)]
        count = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        cuts = np.concatenate([[0], end])[np.concatenate([[0], np.cumsum(count)])].tolist()
        return [data[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def encode_texts(spark: SparkSession, docs: DataFrame, tokens: list[bytes],
                 *keep: str, decoded: bool = False) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``ids``, the tokens of ``text``.

    ``decoded`` adds what the ids decode to, in a column of that name, to check a round trip.

    ``tokens`` (see ``read_ranks``) must hold every single byte, so every text can be
    encoded.  Null and empty texts have no tokens; repeated rows get equal results.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokens)
    kept = docs.select(*keep, F.coalesce("text", F.lit("")).alias("__text"))

    names = [*keep, "ids", *["decoded"] * decoded]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.slice(at, 250)
                ids = encoder.encode(part["__text"].to_pylist())
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
                back = [pa.array(decoder.decode(flat), pa.binary())] if decoded else []
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), flat, *back], names)

    schema = kept.drop("__text").schema.add("ids", ArrayType(IntegerType()))
    return kept.mapInArrow(encode, schema.add("decoded", "binary") if decoded else schema)


def decode_ids(spark: SparkSession, encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its ``ids`` (null: no bytes)."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoder.decode(batch["ids"]), pa.binary())],
                [*batch.schema.names, "decoded"])

    schema = encoded.select("*").schema.add("decoded", "binary")
    return encoded.mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, folder: str, ranks: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text made from them."""
    tokens = read_ranks(spark, ranks)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    both = encode_texts(spark, docs, tokens, "doc_id", decoded=True)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
                       .alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens_multilingual(spark: SparkSession, folder: str) -> DataFrame:
    """``document_tokens`` with the vocabulary for many languages in ``TOKENIZER_DIR``."""
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return document_tokens(spark, folder, path)
