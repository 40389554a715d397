"""Near-duplicate documents by SimHash fingerprints, matched through the Golay code.

Two fingerprints are linked if few of their 64 bits differ. To find the links
without comparing all pairs, a fingerprint is cut into three segments, and each
segment is decoded to the nearest codewords of the binary Golay code. Of three
differing bits, two segments together always have at most one each, and then those two
segments share codewords.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailcast.llm.components import components
from tailcast.plans.common import cut_lineage

#: Bits of each segment; the code's words have 23.
SEGMENTS = (22, 21, 21)
PAIRS = ((0, 1), (0, 2), (1, 2))
SEED = 42
#: Shingles hashed at a time, which bounds the memory of very long texts.
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of word shingles: a bit is set if over half the shingle hashes have it.

    A to Z count as lower case; words end at ASCII white space. Fewer words
    than a shingle make one shingle; no word, or a null text, gives zero.
    """
    import numpy as np
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, SHINGLES_AT_ONCE):
        part = words[i : i + SHINGLES_AT_ONCE + shingle - 1]
        runs = zip(*[part[k:] for k in range(shingle)]) if n > 1 or len(words) == shingle else [words]
        hashes = np.array([digest(join(r), SEED) for r in runs], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def golay_neighbours():
    """For each of the 2,048 syndromes, the changes of up to four bits that lead to a codeword.

    The code is perfect: one codeword lies within three bits of any word. Words
    at exactly three bits from it have five more at four bits. Unused places
    repeat the first change.
    """
    import itertools

    import numpy as np

    changes: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in itertools.combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            changes[int(syndrome(np.array([word]))[0])].append(word)
    return np.array([c + c[:1] * (6 - len(c)) for c in changes], dtype=np.int64)


def syndrome(words):
    """Remainders of 23-bit words by the generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (0b101011100011 << bit - 11)
    return rest


def fingerprints(df: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """``key`` and the signed 64-bit ``fingerprint`` of every row's whole text."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            signed = pa.array([p - (1 << 64) if p >> 63 else p for p in prints], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], names=["key", "fingerprint"])

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def segment_keys(prints: DataFrame) -> DataFrame:
    """Keys of each distinct ``fingerprint``: rows of ``fingerprint``, ``key`` and ``home``.

    A key names two segments and a codeword near each. The pair of nearest codewords
    is ``home``; the others are where a fingerprint with one bit changed in either segment may be at home.
    """

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        changes = golay_neighbours()
        for batch in batches:
            for i in range(0, batch.num_rows, 10_000):
                prints = batch.column(0).slice(i, 10_000).to_numpy()
                rest, near = prints.view(np.uint64), []
                for width in SEGMENTS:
                    word = (rest & np.uint64((1 << width) - 1)).astype(np.int64)
                    rest = rest >> np.uint64(width)
                    near.append((word[:, None] ^ changes[syndrome(word)]) >> 11)
                for p, (a, b) in enumerate(PAIRS):
                    keys = (near[a][:, :, None] << 12 | near[b][:, None, :]) << 2 | p
                    keys = keys.reshape(len(prints), -1)
                    # unused places repeat the nearest codeword
                    first_a, first_b = (near[s] == near[s][:, :1] for s in (a, b))
                    first_a[:, 0] = first_b[:, 0] = False
                    new = ~(first_a[:, :, None] | first_b[:, None, :]).reshape(keys.shape)
                    row, place = np.nonzero(new)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(prints[row]), pa.array(keys[row, place]), pa.array(place == 0)],
                        names=["fingerprint", "key", "home"],
                    )

    return prints.select("fingerprint").mapInArrow(run, "fingerprint bigint, key bigint, home boolean")


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_distance`` (0 to 3) bits."""
    if not 0 <= max_distance <= 3:
        raise ValueError("three segments find differences of up to three bits")
    keys = segment_keys(prints)
    home = keys.where("home").select(F.col("fingerprint").alias("a"), "key")
    near = keys.select(F.col("fingerprint").alias("b"), "key")
    close = F.expr(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    return home.join(near, (home["key"] == near["key"]) & close).select("a", "b").distinct()


def near_duplicates(df: DataFrame, key: str, text: str, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are chained by links of few differing bits.

    Returns one row per row of ``df``: the key column, ``fingerprint`` (signed
    64-bit) and ``component_id``, the smallest key of the group, which is the row's own if
    nothing is like it. Null and blank texts have fingerprint zero and are linked like any
    other. Rows of one key count each; a null key is never the smallest unless all of its group are null.

    Equal fingerprints meet in one aggregate before any matching, so thousands of
    copies cost one row; links are looked up between different fingerprints only.
    """
    prints = cut_lineage(fingerprints(df, key, text, shingle))
    groups = cut_lineage(prints.groupBy("fingerprint").agg(F.min(key).alias("least")))
    linked = components(fingerprint_links(groups, max_distance))
    known = groups.join(linked, groups["fingerprint"] == linked["node"], "left")
    known = known.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = cut_lineage(known.join(smallest, "component").select(F.col("fingerprint").alias("print"), "component_id"))
    return prints.join(ids, prints["fingerprint"] == ids["print"]).select(key, "fingerprint", "component_id")
