"""Phrases whose words keep together, from exact counts of word sequences by multikey quicksort.

Every word starts a suffix: itself and the next words of its piece, up to the
longest phrase. Suffixes are sent to tasks by their leading words, so that all
that begin alike meet; there a three-way quicksort on one word after the other splits them
into smaller, equal and larger ones. The size of an equal part is the count
of a phrase, and parts that are too small are given up unsorted.

A first pass counts single words and finds the leading words that would
overload one task; their suffixes are told apart by one or two more words.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailcast.llm.words import Words, byte_class, content_hashes, lower_case, text_slices
from tailcast.plans.common import cut_lineage

LONGEST = 4
MIN_COUNT = 30
#: A phrase goes if a longer one holds it and occurs at least so often, in percent of its own count.
WITHIN = 80
#: Language of texts without one.
UNKNOWN = "und"
#: Bytes of text whose suffixes a task sorts together.
SLICE = 1 << 22
#: Suffixes sorted together, at most, unless one beginning holds more.
ROUTE_SUFFIXES = 1 << 20
#: Bits of the table that tells rare words from others.
WORD_BITS = 1 << 23
#: Most frequent words that all tasks know by number; others are sent by name.
COMMON = 1 << 18
#: Parts of up to so many pointers are sorted outright, all together.
SMALL = 1 << 12

_SCHEMA = "lang string, phrase string, words int, n bigint"


class Pieces:
    """The words of a slice of texts as numbers.

    ``names`` (Arrow binary) has an empty name first, then the distinct words, then the languages, each after a line
    end, which no word holds; ``hashes`` has a hash of each name. ``ids`` and ``langs`` give every word and its language by their
    place there.
    """

    def __init__(self, data, offsets, langs: list[str | None]):
        import numpy as np
        import pyarrow as pa

        breaks = [(ord(c), ord(c)) for c in ".,;:!?"] + [(0x0A, 0x0D)]
        is_break = byte_class(*breaks)
        is_word = ~(is_break | byte_class((0x20, 0x20), (0x09, 0x09)))
        words = Words(data, offsets, is_word, lower_case())
        encoded = words.values.dictionary_encode()
        text_of = np.repeat(np.arange(len(langs)), np.diff(words.bounds))
        lang = pa.array([b"\n" + (UNKNOWN if x is None else x).encode() for x in langs], pa.large_binary()).dictionary_encode()

        self.names = pa.concat_arrays([pa.array([b""], pa.large_binary()), encoded.dictionary, lang.dictionary])
        self.hashes = content_hashes(self.names)
        self.ids = encoded.indices.to_numpy().astype(np.int64) + 1
        self.langs = (lang.indices.to_numpy().astype(np.int64) + 1 + len(encoded.dictionary))[text_of]
        self._piece = np.searchsorted(np.flatnonzero(is_break[data]), words.starts) + text_of

    def ahead(self, by: int):
        """The word so many places further on in the same piece, for each word; 0 past the piece's end."""
        import numpy as np

        out, here = np.zeros_like(self.ids), self._piece
        if by < len(out):
            out[: len(out) - by] = np.where(here[by:] == here[: len(here) - by], self.ids[by:], 0)
        return out

    def suffixes(self, often):
        """Distinct suffixes of two words or more, up to the first word that isn't marked in ``often`` (by name), and their counts.

        Columns are the language and ``LONGEST`` words, 0 past the end.
        """
        import numpy as np

        columns, going = [self.langs], np.ones(len(self.ids), dtype=bool)
        for d in range(LONGEST):
            going &= often[word := self.ahead(d)]
            columns.append(np.where(going, word, 0))
        longer = columns[2] > 0
        columns = [c[longer] for c in columns]
        packed = _packed(columns)
        order = np.lexsort(packed[::-1])
        first = np.flatnonzero(_changes([k[order] for k in packed]))
        return np.stack([c[order[first]] for c in columns], axis=1).astype(np.int32), np.diff(first, append=len(order))


def _packed(columns: list) -> list:
    """Columns of non-negative 32-bit numbers, two to a key."""
    pairs = [columns[i : i + 2] for i in range(0, len(columns), 2)]
    return [p[0].astype("int64") << 32 | p[1] if len(p) == 2 else p[0] for p in pairs]


def _changes(keys: list):
    """Whether a row differs from the one before in any key; the first does."""
    import numpy as np

    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _strings(values):
    import pyarrow as pa

    return values.cast(pa.large_string()).cast(pa.string())


def _mixed(hashes, last):
    """Hashes of sequences that go on by names with the hashes ``last``."""
    import numpy as np

    return (hashes + last) * np.uint64(0x9E3779B97F4A7C15)


def frequent_prefixes(rows, counts, least: int, done: int = 0) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of row pointers: yields a row, a length and the count of each beginning.

    ``rows`` holds a sequence of numbers in each row, 0 past its end; ``counts`` how often it occurs. Beginnings of up to ``done``
    numbers aren't reported, nor any that occur fewer than ``least`` times: their parts are left unsorted. As is usual, what is left in
    small parts is sorted by a plain sort, here of all of them at once.
    """
    import numpy as np

    stack, small = [(np.arange(len(rows)), 0)], []
    while stack:
        part, depth = stack.pop()
        if len(part) <= SMALL:
            small.append((part, depth))
            continue
        keys = rows[part, depth]
        pivot = keys[len(keys) // 2]
        same = keys == pivot
        if not same.all():
            below = keys < pivot
            stack.append((part[below], depth))
            stack.append((part[~(below | same)], depth))
            part = part[same]
        if pivot and (size := int(counts[part].sum())) >= least:
            if depth >= done:
                yield int(part[0]), depth + 1, size
            if depth + 1 < rows.shape[1]:
                stack.append((part, depth + 1))

    totals = [int(counts[part].sum()) for part, _ in small]
    small = [found for found, total in zip(small, totals) if total >= max(least, 1)]
    if not small:
        return
    sizes = [len(part) for part, _ in small]
    part, depth = np.repeat(np.arange(len(small)), sizes), np.repeat([d for _, d in small], sizes)
    pointers = np.concatenate([p for p, _ in small])
    order = np.lexsort(_packed([part, *rows[pointers].T])[::-1])
    part, depth, pointers = part[order], depth[order], pointers[order]
    new, counts = _changes([part]), counts[pointers]
    for d in range(rows.shape[1]):
        column = rows[pointers, d]
        new |= _changes([column])
        first = np.flatnonzero(new)
        size = np.add.reduceat(counts, first)
        if d >= done:
            good = (size >= least) & (depth[first] <= d) & (column[first] > 0)
            yield from zip(pointers[first[good]].tolist(), [d + 1] * int(good.sum()), size[good].tolist())


def _leading(rows: DataFrame, share: int) -> DataFrame:
    """Counts of all words, and of the first two and three words that start over one in ``share`` suffixes of a slice.

    ``hash`` is that of the word, for several words that of language and words, which take its place.
    """

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), SLICE):
                found = Pieces(data, offsets, batch.column(0).slice(first, len(offsets) - 1).to_pylist())
                key, same, size = np.unique(found.langs << 32 | found.ids, return_inverse=True, return_counts=True)
                lang = pc.utf8_slice_codeunits(_strings(found.names.take(pa.array(key >> 32))), 1)
                word = _strings(found.names.take(pa.array(key & 0xFFFFFFFF)))
                hashes = pa.array(found.hashes[key & 0xFFFFFFFF].view(np.int64))
                columns = [lang, word, hashes, pa.array(np.ones(len(key)), pa.int32()), pa.array(size, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "hash", "words", "n"])
                at = np.arange(len(same))
                mixed = _mixed(found.hashes[found.langs], found.hashes[found.ids])
                for words in (2, 3):
                    heavy = size[same] * share > len(found.ids)
                    at, mixed = at[heavy], mixed[heavy]
                    after = found.ahead(words - 1)[at]
                    at, mixed = at[after > 0], _mixed(mixed, found.hashes[after])[after > 0]
                    key, same, size = np.unique(mixed, return_inverse=True, return_counts=True)
                    many = size * share > len(found.ids)
                    yield pa.RecordBatch.from_arrays(
                        [
                            *[pa.nulls(int(many.sum()), pa.string())] * 2, pa.array(key[many].view(np.int64)),
                            pa.array(np.full(many.sum(), words), pa.int32()), pa.array(size[many], pa.int64()),
                        ],
                        names=["lang", "phrase", "hash", "words", "n"],
                    )

    found = rows.mapInArrow(run, "lang string, phrase string, hash bigint, words int, n bigint")
    return found.groupBy("lang", "phrase", "hash", "words").agg(F.sum("n").alias("n"))


def _frequent_words(leading: DataFrame, least: int) -> bytes:
    """A bit for each place of a word's hash, set if some word there occurs ``least`` times; of a fixed size.

    No phrase with a rare word is frequent. A rare word that shares its place with another is only kept in vain.
    """
    import numpy as np

    bit = F.col("hash").bitwiseAND(WORD_BITS - 1) + 1
    words = leading.where((F.col("words") == 1) & (F.col("n") >= least))
    parts = words.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((WORD_BITS // 32768, 4096), dtype=np.uint8)
    for row in parts.collect():
        table[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.tobytes()


def _common_words(leading: DataFrame, least: int):
    """An empty name and up to ``COMMON`` words, those that occur most (Arrow large binary)."""
    import pyarrow as pa

    words = leading.where((F.col("words") == 1) & (F.col("n") >= least)).groupBy("phrase").agg(F.sum("n").alias("n"))
    words = words.orderBy(F.desc("n"), "phrase").limit(COMMON).select(F.col("phrase").cast("binary").alias("word")).toArrow()
    return pa.concat_arrays([pa.array([b""], pa.large_binary()), *words["word"].cast(pa.large_binary()).chunks])


def _routed(rows: DataFrame, routes: int, heavy: list[int], frequent: bytes, common) -> DataFrame:
    """Suffixes of two words or more by route, packed: ``places`` of their names, column by column, and ``counts``.

    Places count on from the ``common`` names to the pack's own, which come along (``letters`` and where each ``ends``). So a
    word that many routes need isn't spelled out for each.

    ``known`` is the number of leading words that choose the route: two, or one more than a heavy beginning (given by its hash) has.
    """

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        many = np.array(sorted(heavy), dtype=np.int64).view(np.uint64)
        marked = np.unpackbits(np.frombuffer(frequent, np.uint8), bitorder="little").astype(bool)

        def by_route(data, offsets, langs: list[str | None]):
            found = Pieces(data, offsets, langs)
            often = marked[found.hashes & np.uint64(WORD_BITS - 1)]
            often[0] = False
            suffixes, counts = found.suffixes(often)
            mixed = _mixed(found.hashes[suffixes[:, 0]], found.hashes[suffixes[:, 1]])
            mixed, known = _mixed(mixed, found.hashes[suffixes[:, 2]]), np.full(len(suffixes), 2)
            for words in (3, 4):
                more = np.flatnonzero((known == words - 1) & np.isin(mixed, many))
                mixed[more] = _mixed(mixed[more], found.hashes[suffixes[more, words]])
                known[more] = words
            route = (mixed >> np.uint64(33)).astype(np.int64) % routes * (LONGEST + 1) + known
            order = np.argsort(route, kind="stable")
            starts = np.flatnonzero(np.diff(route[order], prepend=-1))
            number, out = pc.index_in(found.names, value_set=common).fill_null(-1).to_numpy().copy(), []
            spelled = number < 0
            for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
                own = suffixes[order[start:stop]]
                used = np.sort(own[spelled[own]])
                used = used[_changes([used])]
                number[used] = np.arange(len(common), len(common) + len(used))
                _, ends, letters = found.names.take(pa.array(used)).cast(pa.binary()).buffers()
                packed = letters.to_pybytes(), ends.to_pybytes()[: 4 * len(used) + 4], number[own.T].tobytes(), counts[order[start:stop]].tobytes()
                out.append((*divmod(int(route[order[start]]), LONGEST + 1), *packed))
            types = (pa.int64(), pa.int32(), *[pa.binary()] * 4)
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, types)]
            return pa.RecordBatch.from_arrays(columns, names=["route", "known", "letters", "ends", "places", "counts"])

        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), SLICE):
                yield by_route(data, offsets, batch.column(0).slice(first, len(offsets) - 1).to_pylist())

    return rows.mapInArrow(run, "route bigint, known int, letters binary, ends binary, places binary, counts binary")


def _counted(routed: DataFrame, least: int, common) -> DataFrame:
    """Counts of phrases of two words or more; those of heavy beginnings come in parts, one from each of their routes."""

    def count(packs: list[tuple], known: int):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        sizes = [len(ends) // 4 - 1 for _, ends, _, _ in packs]
        names = [pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(e), pa.py_buffer(x)]) for n, (x, e, _, _) in zip(sizes, packs)]
        encoded = pa.concat_arrays([x.cast(pa.large_binary()) for x in names]).dictionary_encode()
        names, numbers = pa.concat_arrays([common, encoded.dictionary]), encoded.indices.to_numpy() + len(common)
        rows, at = [], 0
        for size, (_, _, places, _) in zip(sizes, packs):
            places = np.frombuffer(places, np.int32).reshape(LONGEST + 1, -1).copy()
            own = places >= len(common)
            places[own] = numbers[places[own] - len(common) + at]
            rows.append(places)
            at += size
        rows = np.concatenate(rows, axis=1).T
        counts = np.concatenate([np.frombuffer(c, np.int64) for *_, c in packs])
        found = list(frequent_prefixes(rows, counts, least, known))
        if known > 2:
            found += frequent_prefixes(rows[:, :known], counts, 1, 2)
        row, length, n = np.array(found, dtype=np.int64).reshape(-1, 3).T
        words = [names.take(pa.array(np.where(d < length, rows[row, d], 0))) for d in range(LONGEST + 1)]
        phrase = pc.binary_join_element_wise(*words[1:], pa.scalar(b" ", pa.large_binary()))
        # without the line end, and the spaces of the words that shorter phrases lack
        columns = [pc.utf8_slice_codeunits(_strings(words[0]), 1), pc.utf8_rtrim(_strings(phrase), " ")]
        return pa.RecordBatch.from_arrays([*columns, pa.array((length - 1).astype(np.int32)), pa.array(n)], names=["lang", "phrase", "words", "n"])

    def run(batches: Iterator) -> Iterator:
        at, packs = None, []
        for batch in batches:
            for route, known, letters, ends, *numbers in zip(*(c.to_pylist() for c in batch.columns[:4]), *batch.columns[4:]):
                pack = letters, ends, *[x.as_buffer() for x in numbers]  # most of a pack; not copied
                if at != (route, known):
                    if packs:
                        yield count(packs, at[1])
                    at, packs = (route, known), []
                packs.append(pack)
        if packs:
            yield count(packs, at[1])

    return routed.repartition("route").sortWithinPartitions("route", "known").mapInArrow(run, _SCHEMA)



def phrase_counts(df: DataFrame, text: str, lang: str, least: int = MIN_COUNT) -> DataFrame:
    """Exact counts of every word, and of every sequence of up to ``LONGEST`` words that occurs ``least`` times.

    Returns ``lang``, ``phrase`` (words with one space between), ``words`` and ``n``, for each language on its own.
    """
    spark = df.sparkSession
    rows = df.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    leading = cut_lineage(_leading(rows, 8 * partitions))
    total = leading.where("words = 1").agg(F.sum("n")).first()[0] or 0
    routes = max(4 * partitions, -(-total // ROUTE_SUFFIXES))
    heavy = leading.where((F.col("words") > 1) & (F.col("n") * 8 * partitions > total)).select("hash").collect()  # at most 8 for each partition and length
    common = _common_words(leading, least)
    parts = _counted(_routed(rows, routes, [r["hash"] for r in heavy], _frequent_words(leading, least), common), least, common)
    longer = parts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return cut_lineage(leading.where("words = 1").drop("hash").unionByName(longer))


def _sub_phrases(phrase: Column, size: Column) -> Column:
    """All shorter sequences of two words or more inside ``phrase``."""
    words = F.split(phrase, " ")
    lengths = F.filter(F.array(*[F.lit(n) for n in range(2, LONGEST)]), lambda n: n < size)
    inside = F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " ")))
    return F.array_distinct(F.flatten(inside))


def mine_collocations(df: DataFrame, text: str, lang: str, most: int, least: int = MIN_COUNT, within: int = WITHIN) -> DataFrame:
    """The ``most`` phrases of each language whose parts occur together most often, for what the parts occur in all.

    Texts are lower-cased (A-Z) and split at ASCII sentence marks and line ends; words are parted by spaces and tabs. Candidates are
    phrases of two to ``LONGEST`` words that occur at least ``least`` times. Cut in two, a phrase scores two million times its count
    ``a`` over the sum of the counts of both parts, ``l`` and ``r``, rounded down; the cut with the lowest score counts, the
    first of equals. A candidate goes if a longer one holds it and has at least ``within`` percent of its count.

    Returns ``lang``, ``rank`` (from 1; by score, count, phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Null texts are empty, texts without a language have ``und``; repeated rows count each time.
    An empty table has no phrases; other columns take no part.
    """
    counts = phrase_counts(df, text, lang, least)
    candidates = counts.where(f"words > 1 and n >= {least}")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    parts = counts.where(f"n >= {least}")
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    score = F.expr("cast(n as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = candidates.where("words > 2").select("lang", "n", F.explode(_sub_phrases(F.col("phrase"), F.col("words"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    covered = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * within
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    size = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return kept.join(size, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
