"""Alignment of two tokenizers over the same texts, by interval coalescing.

Both cut a text into byte ranges. Sorted by start, with the running maximum
of the ends, the ranges fall into groups wherever a start reaches that maximum: there both
tokenizers end a token. Inside a group every pair of overlapping tokens is a link.

Neither tokenizer has a token that reaches over a single space between two
words, so texts are aligned in units of a space and what follows it. Each
distinct unit of a slice of texts is encoded and aligned once.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailcast.llm.tokens import id_lengths, text_encoder
from tailcast.llm.words import byte_class, text_slices
from tailcast.plans.common import cut_lineage

#: Bytes of texts that a task takes together; one text may exceed it.
SLICE = 1 << 23
#: Linked id pairs that a task counts before it passes them on.
COUNTED = 1 << 20
#: Linked id pairs whose counts are looked up in one pass over the texts.
PAIRS = 1 << 23
#: Units whose tokens are Python lists at one time; those of all others are arrays.
UNITS = 1 << 13
#: sentencepiece's sign for a space.
SPACE = "▁"


class TokenizerPair:
    """A byte-level BPE vocabulary (first) and a sentencepiece model (second), with the bytes of each id (Arrow binary)."""

    def __init__(self, vocabulary: bytes, model: bytes):
        import pyarrow as pa
        import sentencepiece

        _, self.first = text_encoder(vocabulary)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = [self.first.decode_single_token_bytes(i) if n else b"" for i, n in enumerate(id_lengths(self.first))]
        self.first_bytes = pa.array(spelled, pa.large_binary())
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        spelled = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.second_bytes = pa.array(spelled, pa.large_binary())
        self.whole_texts = any(SPACE in p.lstrip(SPACE) for p in pieces)


@functools.lru_cache(maxsize=1)
def tokenizer_pair(vocabulary: bytes, model: bytes) -> TokenizerPair:
    return TokenizerPair(vocabulary, model)


def word_gaps(data, offsets):
    """Places of the single spaces between two words of one text, given the texts' UTF-8 bytes and where each starts.

    A few signs beside which a space is left alone share their first byte with other white space or are combining marks.
    """
    import numpy as np

    visible = (0x21, 0x7E)
    before, after = byte_class(visible, (0x80, 0xBF)), byte_class(visible, (0xC3, 0xCB), (0xCE, 0xE0), (0xE3, 0xF4))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 0) & (at + 1 < len(data))]
    at = at[~edge[at] & ~edge[at + 1] & before[data[at - 1]] & after[data[at + 1]]]
    wide = data[at - 1] >= 0x80
    one, two = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    space_before = wide & ((one == 0xC2) | (two == 0xE1) | (two == 0xE2) | ((two == 0xE3) & (one == 0x80)))
    space_after = (data[at + 1] == 0xE3) & (data[np.minimum(at + 2, len(data) - 1)] == 0x80)
    return at[~space_before & ~space_after]


class Alignment:
    """Tokens, groups and links of several texts, aligned by distinct units, each with a space before it.

    Arrays by unit: ``valid`` (both tokenizers give back its bytes), ``tokens_a``, ``tokens_b``, ``groups``, ``links``; ``pairs`` has the
    linked ids (second's id times 2**32 plus first's) of one unit after the other. Units that aren't valid have no
    tokens. ``places`` has the units of one text after the other, ``bounds`` the first of each text.
    """

    def __init__(self, pair: TokenizerPair, data, offsets):
        import numpy as np
        import pyarrow as pa

        gaps = data[:0] if pair.whole_texts else word_gaps(data, offsets)
        ends = np.sort(np.concatenate([gaps.astype(np.int64) * 2, offsets[1:] * 2 + 1]))  # even: ends at a gap, odd: with the text
        at_gap = ends % 2 == 0
        self.bounds = np.concatenate([[0], np.flatnonzero(~at_gap)[:-1] + 1])
        ends = ends // 2 - np.cumsum(at_gap) + at_gap
        inside = np.ones(len(data), dtype=bool)
        inside[gaps] = False
        parts = [None, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(data[inside])]
        units = pa.Array.from_buffers(pa.large_binary(), len(ends), parts).dictionary_encode()
        self.places, units = units.indices.to_numpy(), units.dictionary
        self._align(pair, units)

    def _align(self, pair: TokenizerPair, units) -> None:
        import numpy as np

        many = len(units)
        _, ends, data = units.buffers()
        ends = np.frombuffer(ends, np.int64)[: many + 1]
        raw, cuts, size = data.to_pybytes(), ends.tolist(), np.diff(ends) + 1
        texts = [raw[i:j].decode() for i, j in zip(cuts, cuts[1:])]
        del cuts
        spelled = np.full(size.sum(), 0x20, dtype=np.uint8)
        spelled[np.arange(len(spelled) - many) + np.repeat(np.arange(1, many + 1), size - 1)] = np.frombuffer(raw, np.uint8)[: ends[-1]]

        def first(some: list[str]) -> list[list[int]]:
            return [pair.first.encode_ordinary(" " + t) for t in some]

        def second(some: list[str]) -> list[list[int]]:
            return pair.second.encode(some, num_threads=1)

        self.valid, sides = size > 1, []
        for encode, names in ((first, pair.first_bytes), (second, pair.second_bytes)):
            flat, tokens = _encoded(encode, texts)
            unit = np.repeat(np.arange(many), tokens)
            self.valid &= self._given_back(flat, unit, names, spelled, size)
            sides.append((flat, unit, names))
        del texts, raw, spelled
        starts = np.cumsum(np.where(self.valid, size, 0))
        (a, unit_a, start_a, end_a), (b, unit_b, start_b, end_b) = (self._ranges(*side) for side in sides)
        del sides, flat, unit
        assert not many or starts[-1] == (end_a[-1] if len(a) else 0)
        self.tokens_a, self.tokens_b = np.bincount(unit_a, minlength=many), np.bincount(unit_b, minlength=many)

        side = np.repeat(np.array([0, 1], np.int8), [len(a), len(b)])
        start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
        order = np.lexsort((side, start))
        reach = np.maximum.accumulate(end[order])
        fresh = np.concatenate([[True], start[order][1:] >= reach[:-1]])[: len(order)]
        group = np.empty(len(order), dtype=np.int32)
        group[order] = np.cumsum(fresh, dtype=np.int32) - 1
        del start, end, order, reach, fresh

        # within groups: the second's tokens from the first one that ends after a token's start to the last that starts before its end
        low, high = np.searchsorted(end_b, start_a, side="right"), np.searchsorted(start_b, end_a, side="left")
        linked = high - low
        other = np.repeat(low - np.cumsum(linked) + linked, linked) + np.arange(linked.sum())
        self.pairs = b[other] << 32 | np.repeat(a, linked)
        self.links = np.bincount(unit_a, linked, many).astype(np.int64)
        first_of_group = np.flatnonzero(np.diff(group[: len(a)], prepend=-1))
        self.groups = np.bincount(unit_a[first_of_group], minlength=many)
        self._tokens = np.concatenate([a, b]).astype(np.int32), group, side

    def _given_back(self, ids, unit, names, spelled, size):
        """Whether the bytes of each unit's tokens are those of the unit."""
        import numpy as np
        import pyarrow as pa

        lengths = np.diff(np.frombuffer(names.buffers()[1], np.int64)[: len(names) + 1])
        good = np.bincount(unit, lengths[ids], len(size)) == size
        data = names.take(pa.array(ids[good[unit]])).buffers()[2]
        want = spelled[np.repeat(good, size)]
        wrong = np.flatnonzero(np.frombuffer(data, np.uint8)[: len(want)] != want) if len(want) else []
        good[np.repeat(np.flatnonzero(good), size[good])[wrong]] = False
        return good

    def _ranges(self, ids, unit, names):
        """Ids of valid units with their units and byte ranges, as if one unit followed the other."""
        import numpy as np

        lengths = np.diff(np.frombuffer(names.buffers()[1], np.int64)[: len(names) + 1])
        kept = self.valid[unit]
        ids, unit = ids[kept], unit[kept]
        ends = np.cumsum(lengths[ids])
        return ids, unit, ends - lengths[ids], ends

    def by_text(self, column):
        """The sum of a figure of the units over each text; 0 if one of its units isn't valid."""
        import numpy as np

        return np.where(self.whole, np.add.reduceat(column[self.places], self.bounds), 0)

    @functools.cached_property
    def whole(self):
        """Whether all units of a text are valid."""
        import numpy as np

        return np.logical_and.reduceat(self.valid[self.places], self.bounds)

    def written(self):
        """The groups of each text: the first's ids, a bar, the second's; commas between ids, semicolons between groups."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        ids, group, side = self._tokens
        order = np.lexsort((side, group))
        ids, group, side = ids[order], group[order], side[order]
        mark = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
        ends = np.cumsum(self.tokens_a + self.tokens_b)
        mark = np.concatenate([mark, [3]])[: len(ids)]
        mark[ends[ends > 0] - 1] = 3
        marks = pa.array([",", "|", ";", ""], pa.large_string()).take(pa.array(mark))
        text = pc.binary_join_element_wise(pa.array(ids).cast(pa.large_string()), marks, pa.scalar("", pa.large_string()))
        _, at, letters = text.buffers()
        at = np.frombuffer(at, np.int64)[np.concatenate([[0], ends])] if len(ids) else np.zeros(len(ends) + 1, np.int64)
        units = pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(at), letters])
        bounds = pa.array(np.append(self.bounds, len(self.places)), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(bounds, units.take(pa.array(self.places))), pa.scalar(";", pa.large_string()))
        return pc.if_else(pa.array(self.whole), joined, pa.scalar("", pa.large_string())).cast(pa.string())


def _encoded(encode: Callable[[list[str]], list[list[int]]], texts: list[str]):
    """The ids of all texts, one after the other, and how many each text has."""
    import numpy as np

    ids, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(texts), UNITS):
        found = encode(texts[i : i + UNITS])
        tokens.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(itertools.chain.from_iterable(found), np.int64, tokens[-1].sum()))
    return np.concatenate(ids), np.concatenate(tokens)


def _summed(keys, sizes):
    """Distinct keys in order, and the sum of their sizes."""
    import numpy as np

    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(sizes[order], first) if len(first) else first


def linked_pairs(df: DataFrame, text: str, vocabulary: bytes, model: bytes) -> DataFrame:
    """How often each id of the first tokenizer (``a``) and of the second (``b``) are linked in all texts: ``n``.

    ``most`` is the highest count of the second's id.
    """

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        pair, none = tokenizer_pair(vocabulary, model), np.zeros(0, dtype=np.int64)
        pairs, times = none, none
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0), SLICE):
                found = Alignment(pair, data, offsets)
                whole = np.repeat(found.whole, np.diff(found.bounds, append=len(found.places)))
                seen = np.bincount(found.places[whole], minlength=len(found.links))
                pairs = np.concatenate([pairs, found.pairs])
                pairs, times = _summed(pairs, np.concatenate([times, np.repeat(seen, found.links)]))
                del found, whole, seen  # before the next slice needs the room
                if len(pairs) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "n"])
                    pairs, times = none, none
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "n"])

    pairs = df.select(F.col(text).alias("text")).where("text != ''").mapInArrow(run, "pair bigint, n bigint")
    pairs = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 0")
    pairs = pairs.select("pair", F.shiftright("pair", 32).alias("b"), "n")
    return pairs.withColumn("most", F.max("n").over(Window.partitionBy("b")))


def _pair_blocks(pairs: DataFrame, most: int) -> Iterator[tuple]:
    """Pairs, sorted, with their counts and whether these are the highest of the second's id, up to about ``most`` at a time."""
    import numpy as np

    per_id = sorted(pairs.groupBy("b").count().collect())  # one row for each id of the vocabulary
    bounds, size = [0], 0
    for b, n in per_id:
        if size and size + n > most:
            bounds.append(b)
            size = 0
        size += n
    for low, high in zip(bounds, [*bounds[1:], 1 << 31]):
        rows = pairs.where((F.col("b") >= low) & (F.col("b") < high)).select("pair", "n", (F.col("n") == F.col("most")).alias("best")).toArrow()
        order = np.argsort(pair := rows["pair"].to_numpy())
        yield pair[order], rows["n"].to_numpy()[order], rows["best"].to_numpy()[order]


def align_tokenizers(df: DataFrame, key: str, text: str, vocabulary: bytes, model: bytes, pairs_at_once: int = PAIRS) -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary and of a sentencepiece model over each whole text.

    The first encodes a space and the text, the second the text, before which it sets a space itself. Special strings
    are ordinary text. Returns one row per row of ``df``: the key column, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (overlapping pairs of tokens), ``n_best`` (links whose ids are linked as often in all texts as the second's id is with
    any), ``count_sum`` (how often the ids of each link are linked in all texts, added up) and ``groups`` (their ids, such as ``5,7|3;8|9``).

    Texts that are null or empty, or that one of the tokenizers doesn't give back byte for byte, have zeros and empty groups, and
    their links don't count. Repeated rows count each time; null keys stay; other columns take no part.

    The texts are read twice, which takes less than to keep their tokens. Counts of linked ids are at most the product
    of the vocabularies; they are looked up in blocks of about ``pairs_at_once``, one pass for each.
    """

    def scan(block: tuple) -> DataFrame:
        def run(batches: Iterator) -> Iterator:
            import numpy as np
            import pyarrow as pa

            known, counts, best = block

            def lookup(pairs, links):
                if not len(known):
                    return links * 0, links * 0
                at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                here = known[at] == pairs
                ends = np.cumsum(links)
                sums = [np.concatenate([[0], np.cumsum(np.where(here, x[at], 0))]) for x in (best.astype(np.int64), counts)]
                return tuple(s[ends] - s[ends - links] for s in sums)

            pair = tokenizer_pair(vocabulary, model)
            for batch in batches:
                for first, data, offsets in text_slices(batch.column(2), SLICE):
                    found = Alignment(pair, data, offsets)
                    columns = [found.tokens_a, found.tokens_b, found.groups, found.links, *lookup(found.pairs, found.links)]
                    rows = batch.slice(first, len(offsets) - 1)
                    columns = [rows.column(0), rows.column(1), *[pa.array(found.by_text(c)) for c in columns], found.written()]
                    del found  # before the next slice needs the room
                    yield pa.RecordBatch.from_arrays(
                        columns, names=["key", "text_hash", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
                    )

        figures = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint"
        return rows.mapInArrow(run, f"key {kind}, text_hash bigint, {figures}, groups string")

    rows = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    pairs = cut_lineage(linked_pairs(df, text, vocabulary, model))
    scans = [scan(block) for block in _pair_blocks(pairs, pairs_at_once)]
    found = scans[0]
    if len(scans) > 1:  # every pass has its part of the counts
        for other in scans[1:]:
            found = found.unionByName(other.withColumn("groups", F.lit("")))
        same = ["key", "text_hash", "n_a", "n_b", "n_groups", "n_links"]
        found = found.groupBy(*same).agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), F.max("groups").alias("groups"), F.count("*").alias("rows")
        )
        times = (F.col("rows") / len(scans)).cast("int")  # rows that are repeated
        found = found.withColumns({c: (F.col(c) / times).cast("bigint") for c in ("n_best", "count_sum")})
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
    return found.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
