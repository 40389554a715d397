"""Words of many texts at once, cut from the byte buffers of an Arrow column without a loop over texts."""

from __future__ import annotations

from collections.abc import Iterator


def byte_class(*ranges: tuple[int, int]):
    """A table that is true for the bytes in ``ranges`` (both ends included)."""
    import numpy as np

    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


def lower_case():
    """A table that maps the bytes of A-Z to a-z and all others to themselves."""
    import numpy as np

    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


def content_hashes(values):
    """A 64-bit hash of each entry of an Arrow large binary array; it depends on nothing else."""
    import numpy as np

    _, places, data = values.buffers()
    ends = np.frombuffer(places, np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].astype(np.uint64) + np.uint64(1)
    sizes, ends = np.diff(ends), ends - ends[0]
    weights = np.cumprod(np.full(min(int(sizes.max(initial=1)), 1 << 12) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64))
    within = np.arange(len(data)) - np.repeat(ends[:-1], sizes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * weights[within % len(weights)], dtype=np.uint64)])
    mixed = sums[ends[1:]] - sums[ends[:-1]]
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def text_slices(column, most: int) -> Iterator[tuple]:
    """Neighbouring rows of a string column with up to ``most`` bytes together (one row may exceed it).

    Yields the first row, the rows' bytes, and where each row starts in them (one more place marks the end). Null
    texts are empty.
    """
    import numpy as np
    import pyarrow as pa

    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, data = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(places, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


class Words:
    """The words of several texts: ``values`` (Arrow binary array, lower-cased), ``starts`` (byte places of the
    words) and ``bounds`` (place of each text's first word; one more marks the end)."""

    def __init__(self, data, offsets, is_word, lower):
        import numpy as np
        import pyarrow as pa

        inside = is_word[lower[data]]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        if len(data):
            before[1:], after[:-1] = inside[:-1], inside[1:]
            before[offsets[offsets < len(data)]] = False  # no word runs from one text into the next
            after[offsets[offsets > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        lengths = np.flatnonzero(inside & ~after) + 1 - self.starts
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(lower[data[inside]])]
        self.values = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        self.bounds = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)
