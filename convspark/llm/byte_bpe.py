"""Byte-level BPE encoding and decoding with a sentencepiece model.

The rank file of a byte-level vocabulary is written as a sentencepiece BPE
model without training: every token's bytes become printable characters (the
usual byte-to-character map), its score is its negative rank, and the
normaliser is the identity. Merging by the highest score is then merging by the
lowest rank. Texts are cut by the vocabulary's split pattern first and each
part is encoded alone; decoding maps the pieces' characters back to bytes.
"""

from __future__ import annotations

import base64
import gc
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from convspark.llm.text import in_parts

#: How texts are cut before encoding.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Parts whose ids a worker remembers; it starts anew when they are so many.
REMEMBERED = 100_000
#: What a worker codes before it hands the result on, so that its memory
#: depends on neither the size of a batch nor the number of its texts.
BYTES_AT_ONCE = 2 << 20
TOKENS_AT_ONCE = 1 << 18


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones for themselves,
    the others, in order, from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_ranks(lines: str | bytes) -> list[bytes]:
    """Tokens in the order of their ranks, which must run from 0 without gaps."""
    pairs = [line.split() for line in lines.splitlines() if line.strip()]
    tokens = dict((int(rank), base64.b64decode(token)) for token, rank in pairs)
    if sorted(tokens) != list(range(len(pairs))):
        raise ValueError("ranks must be distinct and run from 0 without gaps")
    return [tokens[i] for i in range(len(tokens))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model in which a piece's id is its rank."""
    chars = byte_characters()
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(chars[b] for b in token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type = model_pb2.TrainerSpec.BPE
    spec.vocab_size = len(model.pieces)
    spec.unk_id, spec.bos_id, spec.eos_id, spec.pad_id = len(tokens), -1, -1, -1
    norm = model.normalizer_spec
    norm.name = "identity"
    norm.add_dummy_prefix = norm.remove_extra_whitespaces = norm.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes and decodes texts with one model; a worker keeps it between batches."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.to_chars = dict(enumerate(byte_characters()))
        back = {ord(c): b for b, c in self.to_chars.items()}
        tokens = [bytes(back[ord(c)] for c in self.pieces.id_to_piece(i))
                  for i in range(self.pieces.get_piece_size() - 1)]
        self.whole = {token: array("I", [i]).tobytes() for i, token in enumerate(tokens)}
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def learn(self, parts: set[str]) -> None:
        """Remembers the ids of new parts. A part that is itself a token is that token."""
        rest = []
        for part in parts:
            ids = self.whole.get(part.encode())
            if ids is None:
                rest.append(part)
            else:
                self.known[part] = ids
        mapped = [part.encode().decode("latin-1").translate(self.to_chars) for part in rest]
        for part, ids in zip(rest, self.pieces.encode(mapped, num_threads=1)):
            self.known[part] = array("I", ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        gc.disable()  # millions of short lists, none in a cycle, would set it off again and again
        try:
            return self._encode(texts)
        finally:
            gc.enable()

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        parts = [self.split.findall(text or "") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set().union(*parts).difference(self.known))
        known = self.known
        return [b"".join([known[part] for part in own]) for own in parts]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a run of ids."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[ids] - (ends - sizes), sizes)
        return self.bytes[shift + np.arange(len(shift))]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def load_model(spark: SparkSession, path: str) -> bytes:
    """The model of a rank file; Spark reads the file, so any store will do."""
    text = "\n".join(row.value for row in spark.read.text(path).collect())
    return sentencepiece_model(read_ranks(text))


def _encoded(codec: Codec, texts: pa.Array) -> pa.ListArray:
    found = codec.encode(texts.to_pylist())
    ends = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.int32))


def _decoded(codec: Codec, lists: pa.ListArray) -> pa.Array:
    ids, sizes = lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
    ends = np.concatenate([[0], np.cumsum(codec.lengths[ids])])
    stops = ends[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
    data = b"".join([codec.decode(ids[i:i + TOKENS_AT_ONCE]).tobytes()
                     for i in range(0, len(ids), TOKENS_AT_ONCE)])
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(stops), pa.py_buffer(data)])


def encode(docs: DataFrame, model: bytes, text: str = "text", name: str = "ids") -> DataFrame:
    """Adds the token ids of each whole text, without special tokens.

    A null or empty text has no ids. A column ``name`` is replaced; rows are
    never dropped or merged.
    """

    @arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in in_parts(texts, BYTES_AT_ONCE):
            yield _encoded(_codec(model), part)

    return docs.withColumn(name, ids(F.col(text)))


def decode(tokens: DataFrame, model: bytes, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Adds the bytes that the ids stand for (binary: ids need not end on whole
    characters). Null ids give empty bytes."""

    @arrow_udf("binary")
    def text(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in in_parts(lists, BYTES_AT_ONCE):
            yield _decoded(_codec(model), part)

    return tokens.withColumn(name, text(F.col(ids)))


def encode_and_decode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids",
                      decoded: str = "decoded") -> DataFrame:
    """``encode`` and ``decode`` in one pass, so a task has one worker with the model."""

    @arrow_udf("ids array<int>, decoded binary")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in in_parts(texts, BYTES_AT_ONCE):
            found = _encoded(_codec(model), part)
            yield pa.StructArray.from_arrays([found, _decoded(_codec(model), found)], ["ids", "decoded"])

    return docs.withColumn("_coded", both(F.col(text))).withColumns(
        {ids: F.col("_coded.ids"), decoded: F.col("_coded.decoded")}).drop("_coded")


def ids_digest(ids: str) -> F.Column:
    """SHA-256 of the ids as little-endian unsigned 32-bit integers, in lower-case hex."""
    @arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        values = lists.values.to_numpy(zero_copy_only=False).astype("<i4")
        ends = lists.offsets.to_numpy()
        return pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest()
                         for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return digest(F.col(ids))
