"""Packing of tokenised documents into training sequences by minimum bin slack.

Documents are cut into full windows and one rest each. The rests are packed
by their lengths alone: for each window a subset-sum table over the lengths
still there, held as the bits of one integer, tells which total comes closest to the
window, and a walk back through the table counts how many rests of each
length make it up. The same choice serves as many windows as the counts allow.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailcast.llm.tokens import text_encoder

WINDOW = 1024
#: Tokens (uint32) of rests that a task holds before it packs them.
HELD_TOKENS = 8_000_000
#: A window may stay this many tokens short before a rest is cut to fill it.
SLACK = 4


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many items of each length fill ``room`` best, never beyond it.

    ``counts`` maps lengths (at least 1) to the items there are. The longest one that fits
    is always used, so that the hard items go first. An exact answer: bit ``t``
    of a state says that some choice sums to ``t``.
    """
    lengths = sorted((n for n, c in counts.items() if c and n <= room), reverse=True)
    if not lengths:
        return {}
    first, room = lengths[0], room - lengths[0]
    mask = (1 << room + 1) - 1
    states, steps = [1], []
    for n in lengths:
        left, batch = min(counts[n] - (n == first), room // n), 1
        while left > 0:  # 1, 2, 4, ... items at once
            take = min(batch, left)
            steps.append((n, take))
            states.append(states[-1] | states[-1] << n * take & mask)
            left, batch = left - take, batch * 2
        if states[-1] >> room & 1:
            break
    total = states[-1].bit_length() - 1
    chosen = defaultdict(int, {first: 1})
    for (n, take), before in zip(reversed(steps), reversed(states[:-1])):
        if not before >> total & 1:
            chosen[n] += take
            total -= n * take
    return dict(chosen)


def pack_rests(rests: list[tuple[int, int, int]], window: int, slack: int = SLACK) -> Iterator[list[tuple[int, int, int]]]:
    """Fill windows from ``rests``, each (item, start, length) with a length from 1 to ``window``.

    Yields the pieces of one sequence at a time. If no choice comes within
    ``slack`` of the window, the longest rest left is cut to fill it. What is
    left at the end is cut into sequences whose lengths are powers of two.
    """
    by_length = defaultdict(list)
    for rest in rests:
        by_length[rest[2]].append(rest)
    while by_length:
        counts = {n: len(items) for n, items in by_length.items()}
        chosen = closest_fill(counts, window)
        gap = window - sum(n * k for n, k in chosen.items())
        for _ in range(min(counts[n] // k for n, k in chosen.items())):
            pieces = [by_length[n].pop() for n, k in chosen.items() for _ in range(k)]
            for n in chosen:
                if not by_length[n]:
                    del by_length[n]
            if gap > slack:
                if not by_length:
                    yield from _powers_of_two(pieces)
                    return
                item, start, length = by_length[longest := max(by_length)].pop()
                if not by_length[longest]:
                    del by_length[longest]
                pieces.append((item, start, gap))
                by_length[length - gap].append((item, start + gap, length - gap))
                yield pieces
                break  # the counts have changed
            yield pieces


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    total = sum(n for _, _, n in pieces)
    pieces = pieces[::-1]
    while total:
        room = 1 << total.bit_length() - 1
        total -= room
        out = []
        while room:
            item, start, length = pieces.pop()
            take = min(room, length)
            out.append((item, start, take))
            room -= take
            if take < length:
                pieces.append((item, start + take, length - take))
        yield out


def pack_documents(df: DataFrame, key: str, text: str, vocabulary: bytes, end_id: int = 0, window: int = WINDOW) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and pack all ids into sequences of at most ``window``.

    Returns one row per piece: the key column, ``start`` (its document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (the document's ids with the end id), ``sequence_id`` and ``offset`` (its
    place there). A null or empty text is the end id alone. Repeated rows are
    packed each on its own; null keys stay; other columns take no part.

    Every task packs the rests of its own partition, up to ``HELD_TOKENS`` at a
    time, so nothing is shuffled and nothing but the last few
    sequences of a round is shorter than the window.
    """

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        encode, _ = text_encoder(vocabulary)
        end = np.array([end_id], dtype="<u4")
        sequence = TaskContext.get().partitionId() << 33
        keys, rests, held, held_tokens = [], [], {}, 0
        out: list[tuple] = []

        def flush():
            columns = list(zip(*out)) or [[]] * 7
            types = [batch_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
            out.clear()
            return batch

        def packed():
            nonlocal sequence
            for pieces in pack_rests(rests, window):
                offset = 0
                for item, start, length in pieces:
                    first, ids, size = held[item]
                    out.append((keys[item], start, length, ids[start - first : start - first + length].tobytes(), size, sequence, offset))
                    offset += length
                sequence += 1
                if len(out) >= 4000:
                    yield flush()
            keys.clear(), rests.clear(), held.clear()

        batch_type = pa.null()
        for batch in batches:
            batch_type = batch.schema.field(0).type
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([encode(t.as_py() or ""), end])
                full = len(ids) // window * window
                for start in range(0, full, window):
                    out.append((k, start, window, ids[start : start + window].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                if full < len(ids):
                    rests.append((len(keys), full, len(ids) - full))
                    held[len(keys)] = (full, ids[full:].copy(), len(ids))
                    held_tokens += len(ids) - full
                    keys.append(k)
                if len(out) >= 4000:
                    yield flush()
                if held_tokens >= HELD_TOKENS:
                    yield from packed()
                    held_tokens = 0
        yield from packed()
        if out:
            yield flush()

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
