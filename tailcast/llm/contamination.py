"""Benchmark passages in documents, found by Wu-Manber search for many word sequences at once.

A passage is a window of ``size`` consecutive words of a benchmark item, or a
shorter item as a whole. For windows of one length a table says how far the search may move on
after the last two words read: those that stand in no window let it skip almost a
whole window. Where they end a window, the windows with that ending are
compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailcast.llm.words import Words, byte_class, lower_case, text_slices

WINDOW = 10
#: Bytes of benchmark text that are searched for in one pass over the documents; more text takes more passes.
ITEM_BYTES = 1 << 25
#: Bytes of documents that a task searches together.
SLICE = 1 << 22


def _words(data, offsets) -> Words:
    return Words(data, offsets, byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)), lower_case())


class WindowSearch:
    """Wu-Manber search for windows of one length, over words given as numbers.

    ``windows`` has a row of word numbers for each window and ``items`` the item that it stands in.
    """

    def __init__(self, windows, items):
        import numpy as np

        count, self.length = windows.shape
        self.block = min(2, self.length)
        self.skip = self.length - self.block + 1
        self.bits = max(10, (4 * count * self.skip).bit_length())
        self.shift = np.full(1 << self.bits, self.skip, dtype=np.int16)
        for end in range(self.block - 1, self.length):  # a block's last place in any window counts
            self.shift[self._slot(windows[:, end - self.block + 1], windows[:, end])] = self.length - 1 - end
        self.endings: dict[bytes, dict[bytes, set[int]]] = {}
        tail = 4 * self.block
        for row, item in zip(windows.astype(np.int32), items):
            window = row.tobytes()
            self.endings.setdefault(window[-tail:], {}).setdefault(window, set()).add(int(item))

    def _slot(self, first, last):
        import numpy as np

        mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + last.astype(np.uint64)
        return (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - self.bits)

    def find(self, numbers, text_of) -> Iterator[tuple[int, set[int]]]:
        """Last word of each window that occurs within one text, and the window's items.

        The search starts in many places at once, ``skip`` words apart; each goes on until it reaches the next one's start.
        """
        import numpy as np

        at = np.arange(self.length - 1, len(numbers), self.skip)
        until, reached = np.minimum(at + self.skip, len(numbers)), []
        while len(at):
            step = self.shift[self._slot(numbers[at - self.block + 1], numbers[at])]
            reached.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < until
            at, until = at[going], until[going]
        ends = np.concatenate(reached) if reached else at
        ends = ends[text_of[ends] == text_of[ends - self.length + 1]]
        tail = 4 * self.block
        for end in ends.tolist():
            window = numbers[end - self.length + 1 : end + 1].tobytes()
            if items := self.endings.get(window[-tail:], {}).get(window):
                yield end, items


class PassageSearch:
    """Finds the windows of benchmark items, given as pairs of id and text, in slices of documents."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        import numpy as np
        import pyarrow as pa

        self.ids = [i for i, _ in items]
        texts = pa.array([t for _, t in items], pa.large_string())
        groups: dict[int, list] = {}
        parts, seen = [], 0
        for first, data, offsets in text_slices(texts, ITEM_BYTES):
            words = _words(data, offsets)
            parts.append(words.values)
            groups[seen] = [first, words.bounds]
            seen += len(words)
        encoded = pa.concat_arrays(parts).dictionary_encode() if parts else pa.array([], pa.large_binary()).dictionary_encode()
        self.vocabulary, numbers = encoded.dictionary, encoded.indices.to_numpy()
        by_length: dict[int, list] = {}
        for start, (first, bounds) in groups.items():
            for i, (a, b) in enumerate(zip(bounds[:-1] + start, bounds[1:] + start), first):
                if b > a:
                    length = min(size, b - a)
                    windows = np.lib.stride_tricks.sliding_window_view(numbers[a:b], length)
                    by_length.setdefault(length, []).append((windows, np.full(len(windows), i)))
        self.searches = [WindowSearch(*map(np.concatenate, zip(*found))) for found in by_length.values()]

    def search(self, data, offsets) -> tuple[list[int], dict[int, tuple[list, list]]]:
        """Words of each text, and for texts with passages their hit runs of words and the items found."""
        import numpy as np
        import pyarrow.compute as pc

        words = _words(data, offsets)
        sizes = np.diff(words.bounds)
        numbers = pc.fill_null(pc.index_in(words.values, value_set=self.vocabulary), -1).to_numpy().astype(np.int32)
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        hits, items = np.zeros(len(words) + 1, dtype=np.int32), {}
        for search in self.searches:
            for end, found in search.find(numbers, text_of):
                hits[end - search.length + 1] += 1
                hits[end + 1] -= 1
                items.setdefault(int(text_of[end]), set()).update(found)
        covered = np.cumsum(hits) > 0
        result = {}
        for text, found in items.items():
            own = covered[words.bounds[text] : words.bounds[text + 1]]
            turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
            result[text] = ([{"first": a, "stop": b} for a, b in turns.tolist()], [self.ids[i] for i in found])
        return sizes.tolist(), result


def _item_blocks(items: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str | None, str]]]:
    """Items with a text, in lists of up to ``most`` bytes; the first list may be empty."""
    block, size, any_yet = [], 0, False
    for row in items.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t")).where("t is not null").toLocalIterator():
        if block and size + len(row.t) > most:
            yield block
            block, size, any_yet = [], 0, True
        block.append((row.i, row.t))
        size += len(row.t)
    if block or not any_yet:
        yield block


def find_contamination(
    df: DataFrame, key: str, text: str, items: DataFrame, item_id: str, item_text: str,
    size: int = WINDOW, item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """Words of each text that lie in a window of ``size`` consecutive words of any item.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared in ASCII lower case. An item
    with fewer words is one window; one without words has none. Returns one row per row of ``df``: the key
    column, ``n_words``, ``n_hit`` (words in windows), ``items`` (sorted ids as text) and ``spans`` (hit runs as
    structs ``first``, ``stop``, counted in words from 0). A null or empty text has no words. Repeated rows and null keys stay. Items
    that share an id count as one; windows of items without id hit words but add no id. Other columns take no part.

    The items are a stated query set: they are read in blocks of ``item_bytes``, each searched for in one pass over
    the documents, so neither a task nor the driver holds more than one block.
    """

    def scan(block: list[tuple[str | None, str]]) -> DataFrame:
        def run(batches: Iterator) -> Iterator:
            import pyarrow as pa

            search = PassageSearch(block, size)
            spans = pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())]))
            for batch in batches:
                for first, data, offsets in text_slices(batch.column(2), SLICE):
                    sizes, found = search.search(data, offsets)
                    hit = [found.get(i, ([], [])) for i in range(len(sizes))]
                    rows = batch.slice(first, len(sizes))
                    columns = [rows.column(0), rows.column(1), pa.array(sizes, pa.int64())]
                    columns += [pa.array([s for s, _ in hit], spans), pa.array([i for _, i in hit], pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "text_hash", "n_words", "spans", "items"])

        schema = f"key {kind}, text_hash bigint, n_words bigint, spans array<struct<first:bigint,stop:bigint>>, items array<string>"
        return rows.mapInArrow(run, schema)

    rows = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    scans = [scan(block) for block in _item_blocks(items, item_id, item_text, item_bytes)]
    found = scans[0]
    if len(scans) > 1:
        for other in scans[1:]:
            found = found.unionByName(other)
        found = found.groupBy("key", "text_hash", "n_words").agg(
            F.flatten(F.collect_set("spans")).alias("spans"), F.flatten(F.collect_set("items")).alias("items"), F.count("*").alias("times")
        )
        copies = F.explode(F.sequence(F.lit(1), (F.col("times") / len(scans)).cast("int")))  # rows that are repeated
        found = found.withColumn("copy", copies)
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done.upto, s.stop).alias("upto"),
            (done.n + F.greatest(F.lit(0), s.stop - F.greatest(done.upto, s.first))).alias("n"),
        ),
        lambda done: done.n,
    )
    ids = F.array_sort(F.array_distinct(F.filter("items", lambda i: i.isNotNull())))
    return found.select(F.col("key").alias(key), "n_words", covered.alias("n_hit"), ids.alias("items"), "spans")
