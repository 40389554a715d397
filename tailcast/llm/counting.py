"""Token counts of whole texts, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailcast.llm.tokens import id_lengths, text_encoder

#: Bytes of a chunk, and bytes that it shares at first with the one before.
CHUNK, OVERLAP = 1 << 15, 1 << 9
#: Code points beyond this one aren't looked at; no text is split beside them.
LAST_LETTER = 0x323AF


@functools.cache
def _kinds():
    """How the pre-tokenizer sees each character: 1 a letter, 2 a number, 3 white space, 4 another sign; 0 if that isn't sure."""
    import numpy as np

    def kind(character: str) -> int:
        category = unicodedata.category(character)
        if category == "Cn" or "\x1c" <= character <= "\x1f":  # newer Unicode versions may differ
            return 0
        return 3 if character.isspace() else {"L": 1, "N": 2}.get(category[0], 4)

    return np.array([kind(chr(c)) for c in range(LAST_LETTER + 1)] + [0], dtype=np.int8)


def split_places(data: bytes, start: int, stop: int):
    """Places in ``data`` between ``start`` and ``stop`` where a letter or number meets another kind of character, or any sign white space."""
    import numpy as np

    points = np.frombuffer(data[start:stop].decode().encode("utf-32-le"), np.uint32)
    kind = _kinds()[np.minimum(points, LAST_LETTER + 1)]
    places = start + np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
    left, right = kind[:-1], kind[1:]
    return places[:-1][(left > 0) & (right > 0) & (left != right) & ((left < 3) | (left == 4) & (right == 3))]


class TokenCounter:
    """Counts tokens in linear time; memory grows with a chunk, not with the text.

    Texts of over ``chunk`` bytes are encoded chunk by chunk. Two neighbours
    are joined at a place in their overlap where both end a token and where a
    letter or number meets another kind of character, or any sign white space. The pre-tokenizer always splits there
    and reads only what follows, so from that place on the right chunk's
    tokens are those of the whole text. The place keeps so far from the chunks' ends that no special string around it is cut.
    Without such a place the overlap widens to everything since the last one, and the next
    chunk is as long as that; so text that can't be split anywhere is encoded a few times in all.
    """

    def __init__(self, vocabulary: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.encode, encoding = text_encoder(vocabulary)
        self.lengths = id_lengths(encoding)
        self.chunk, self.overlap = chunk, overlap
        self.margin = max((len(t.encode()) for t in encoding.special_tokens_set), default=0)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk // 4:
            return len(self.encode(text))
        return self.count_bytes(text.encode())

    def _ends(self, data: bytes, start: int, stop: int):
        """Places in ``data`` where the tokens of its part end."""
        return start + self.lengths[self.encode(data[start:stop].decode())].cumsum()

    def count_bytes(self, data: bytes) -> int:
        """``count`` of UTF-8 bytes."""
        import numpy as np

        def character(at: int) -> int:
            while at < len(data) and data[at] & 0xC0 == 0x80:
                at -= 1
            return at

        total, joined = 0, 0  # tokens before the last joint, and its place
        stop = character(min(self.chunk, len(data)))
        left = self._ends(data, 0, stop)
        while stop < len(data):
            overlap, after = self.overlap, character(min(stop + max(self.chunk, stop - joined), len(data)))
            while True:
                start = character(max(joined, stop - overlap))
                right = self._ends(data, start, after)
                low = max(joined, start + self.margin * (start > joined))
                both = np.intersect1d(left[(left > low) & (left < stop - self.margin)], right, assume_unique=True)
                joint = int(np.intersect1d(both, split_places(data, start, stop)).max(initial=0))
                if joint or start == joined:
                    break
                overlap = stop
            if joint:
                total += int(np.searchsorted(left, joint, side="right") - np.searchsorted(left, joined, side="right"))
                joined = joint
            left, stop = right, after
        return total + len(left) - int(np.searchsorted(left, joined, side="right"))


def count_tokens(df: DataFrame, key: str, text: str, vocabulary: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Bytes and tokens of each whole text, as the vocabulary's library counts them.

    Returns one row per row of ``df``: the key column, ``n_bytes`` (UTF-8) and
    ``n_tokens``. A null or empty text has none. Repeated rows and null keys
    stay; other columns of ``df``, whatever their names, take no part.
    """

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        counter = TokenCounter(vocabulary, chunk, overlap)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([counter.count(t) for t in texts], pa.int64())],
                names=["key", "n_bytes", "n_tokens"],
            )

    rows = df.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("key", key)
