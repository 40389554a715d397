"""Byte-level BPE encoding and decoding on a ``sentencepiece`` model built from the vocabulary.

The vocabulary is a ``tiktoken`` rank file. Each byte becomes the Latin-1
character of its number, so that a piece of bytes is a piece of text, and
its score is the negative rank: the model's best-scored merge is then the
merge of the lowest rank. Nothing is trained.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailcast.llm.tokens import SPLIT_PATTERN

#: Stands between the parts of the split pattern; no piece holds it, so no merge crosses it.
SEPARATOR = "\u0100"
#: Stands for the byte zero, which the model takes in no piece.
ZERO = "\u0101"
#: Distinct parts whose ids a Python worker keeps; beyond it the store starts afresh.
CACHED_PARTS = 500_000
#: Texts encoded together; new parts among them go to the model in one call.
ROWS_AT_ONCE = 500


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Bytes of each token and its rank, from a file with a base64 token and a rank on each line."""
    return {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line.strip())}


def as_text(data: bytes) -> str:
    """``data`` with each byte as one character."""
    return data.decode("latin-1").replace("\0", ZERO)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes(out + bytes([n]))


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message: text or message, integer, or 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """A serialised ``sentencepiece`` BPE model whose first ids are the places of the tokens by rank.

    Piece fields: text 1, score 2, type 3 (1 normal, 2 unknown). Model fields:
    pieces 1, trainer settings 2 (3 model type: 2 is BPE; 4 vocabulary size;
    40 id of the unknown piece; 41, 42, 43 no begin, end or padding piece),
    normaliser settings 3 (1 name; 3, 4, 5 no prefix, no trimming, no escapes).
    """
    missing = [b for b in range(256) if bytes([b]) not in ranks]
    if missing:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    tokens = sorted(ranks, key=ranks.__getitem__)
    pieces = [_field(1, as_text(t).encode()) + _field(2, -float(ranks[t])) + _field(3, 1) for t in tokens]
    pieces.append(_field(1, SEPARATOR.encode()) + _field(2, -1e9) + _field(3, 1))
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    none = (1 << 64) - 1  # -1 as a varint
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(pieces) - 1) + b"".join(_field(n, none) for n in (41, 42, 43))
    normaliser = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


class ByteCodec:
    """Encodes texts to ids and ids back to bytes, by the merges of one rank file."""

    def __init__(self, rank_file: bytes):
        import numpy as np
        import regex
        import sentencepiece

        ranks = read_ranks(rank_file)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(ranks))
        self.parts = regex.compile(SPLIT_PATTERN).findall
        tokens = sorted(ranks, key=ranks.__getitem__)
        self.rank_of_place = np.array([ranks[t] for t in tokens], dtype="<u4")
        by_rank = dict(zip(self.rank_of_place.tolist(), tokens))
        top = max(by_rank) + 1
        self.spelling = _Spelling([by_rank.get(i, b"") for i in range(top)])
        self.digits = _Spelling([b"%d " % i for i in range(top)])
        self.known: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        split = [self.parts(t) for t in texts]
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        known = self.known
        new = list({p for parts in split for p in parts}.difference(known))
        for part, places in zip(new, self.model.encode([as_text(p.encode()) for p in new], num_threads=1)):
            known[part] = self.rank_of_place[places].tobytes()
        return [b"".join(map(known.__getitem__, parts)) for parts in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        return self.spelling.write(ids)

    def as_decimals(self, ids: bytes) -> bytes:
        """The ids as decimal numbers with one space between."""
        return self.digits.write(ids)[:-1]


class _Spelling:
    """A byte string for each id, written one after another for a sequence of ids."""

    def __init__(self, strings: list[bytes]):
        import numpy as np

        self.all = np.frombuffer(b"".join(strings), dtype=np.uint8)
        self.length = np.array([len(s) for s in strings], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length

    def write(self, ids: bytes) -> bytes:
        import numpy as np

        out = []
        every = np.frombuffer(ids, dtype="<u4")
        for i in range(0, len(every), 1 << 18):  # bounds the memory of very long texts
            part = every[i : i + (1 << 18)]
            n = self.length[part]
            ends = np.cumsum(n)
            at = np.repeat(self.start[part] - ends + n, n) + np.arange(ends[-1])
            out.append(self.all[at].tobytes())
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteCodec:
    """The worker's codec of one rank file; its store lasts from task to task."""
    return ByteCodec(rank_file)


def round_trip(df: DataFrame, key: str, text: str, rank_file: bytes) -> DataFrame:
    """Encode each whole text and decode its ids again.

    Returns one row per row of ``df``: the key column, ``n_tokens``, ``ids``
    (decimal numbers with one space between) and ``decoded`` (the bytes that
    the ids stand for). A null text counts as an empty one: no ids, no bytes.
    Special strings are ordinary text. Repeated rows and null keys stay; other
    columns of ``df``, whatever their names, take no part.
    """

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        coder = codec(rank_file)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                ids = coder.encode_batch([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array([coder.as_decimals(x) for x in ids], pa.binary()).cast(pa.string()),
                        pa.array([coder.decode(x) for x in ids], pa.binary()),
                    ],
                    names=["key", "n_tokens", "ids", "decoded"],
                )

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_tokens bigint, ids string, decoded binary").withColumnRenamed("key", key)
