"""Token ids, counts and packing against the tokenizer libraries themselves."""

import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tailcast.llm.byte_codec import ByteCodec, model_bytes, read_ranks, round_trip
from tailcast.llm.counting import TokenCounter, count_tokens
from tailcast.llm.packing import closest_fill, pack_documents, pack_rests
from tailcast.llm.tokens import SPLIT_PATTERN, read_file, tokenizer_file

# invented texts: blank, special strings, other scripts, runs of spaces, one very long word and one long text
TEXTS = [
    None, "", " ", "a  b \n\n c", "it's 'll  'sam", "<|endoftext|> x <|endoftext|>", "日本語 テキスト ²³", "\0 \x1c \x85 　x",
    "x" * 3000, "one two, three.\n" * 900, "one two, three.\n" * 900, "é" * 700 + " " + "語" * 700,
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def expected(vocabulary):
    library = Tokenizer.from_str(vocabulary.decode())
    return [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture
def documents(spark):
    rows = [(i, t, "n", 1, "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string, start int, key string")


def test_counts_equal_the_library(documents, vocabulary, expected):
    found = {r.doc_id: r for r in count_tokens(documents, "doc_id", "text", vocabulary, chunk=500, overlap=8).collect()}
    assert [found[i].n_tokens for i in range(len(TEXTS))] == [len(e) for e in expected]
    assert [found[i].n_bytes for i in range(len(TEXTS))] == [len((t or "").encode()) for t in TEXTS]


@pytest.mark.parametrize("chunk,overlap", [(40, 2), (64, 30), (1000, 4)])
def test_any_chunk_gives_the_same_count(vocabulary, expected, chunk, overlap):
    counter = TokenCounter(vocabulary, chunk, overlap)
    assert [counter.count_bytes((t or "").encode()) for t in TEXTS] == [len(e) for e in expected]


@pytest.mark.parametrize("unit", ["漢字かな交じり文", "漢字かな，交じり文。", "ab1.c", "aeiou", "x<|endoftext|>y"])
def test_long_texts_without_spaces_take_linear_work(vocabulary, unit):
    counter, text = TokenCounter(vocabulary), unit * 60_000
    encode, encoded = counter.encode, []
    counter.encode = lambda part: encoded.append(len(part)) or encode(part)
    assert counter.count(text) == len(encode(text))
    assert sum(encoded) < 8 * len(text)


def test_random_texts_join_at_the_right_places(vocabulary):
    rng, counter = random.Random(4), TokenCounter(vocabulary, 64, 16)
    # made up for the test: pieces that the pre-tokenizer treats in different ways
    parts = ["<|endoftext|>", "don't", "'ll", " ", "  ", "\n", "漢字", "é", "1", "22", ".", "...", "\x1c", "\u3000", "a", "Word", "\u0301", "\U0001f600"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randrange(20, 200)))
        assert counter.count_bytes(text.encode()) == len(counter.encode(text))


def test_round_trip_equals_tiktoken(documents):
    ranks = read_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    found = {r.doc_id: r for r in round_trip(documents, "doc_id", "text", ranks).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i].ids == " ".join(map(str, library.encode_ordinary(text or "")))
        assert bytes(found[i].decoded) == (text or "").encode()
        assert found[i].n_tokens == len(found[i].ids.split())


def test_codec_decodes_any_bytes_and_needs_every_byte():
    codec = ByteCodec(read_file(tokenizer_file("byte_bpe_50k.tiktoken")))
    assert codec.decode(np.arange(256, dtype="<u4").tobytes()) != b""
    with pytest.raises(ValueError):
        model_bytes({b"a": 0})


def test_closest_fill_is_exact():
    rng = np.random.default_rng(5)
    for _ in range(200):
        counts = {int(n): int(rng.integers(1, 4)) for n in rng.integers(1, 40, 4)}
        room = int(rng.integers(5, 60))
        sums = {0}
        longest = max((n for n in counts if n <= room), default=None)
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1 - (n == longest)) if s + n * k <= room - (longest or 0)}
        chosen = closest_fill(counts, room)
        assert all(k <= counts[n] for n, k in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == (max(sums) + longest if longest else 0)


@pytest.mark.parametrize("lengths", [[700] * 300, [1023] * 50, [1] * 3000, [], [5], list(range(1, 1024)) * 2])
def test_rests_fill_their_windows(lengths):
    sequences = list(pack_rests([(i, 0, n) for i, n in enumerate(lengths)], 1024))
    totals = [sum(n for _, _, n in s) for s in sequences]
    assert sum(totals) == sum(lengths) and max(totals, default=0) <= 1024
    assert sum(1024 - t for t in totals if t & (t - 1)) <= 4 * len(totals)


def test_packing_holds_every_id_once(documents, expected, vocabulary):
    pieces = pack_documents(documents.repartition(2), "doc_id", "text", vocabulary).collect()
    found, places = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and p.start == len(found.setdefault(p.doc_id, []))
        assert p.doc_tokens == len(expected[p.doc_id]) + 1
        found[p.doc_id] += ids
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == {i: e + [0] for i, e in enumerate(expected)}
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024


def test_empty_table(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(none, "doc_id", "text", vocabulary).count() == 0
    assert count_tokens(none, "doc_id", "text", vocabulary).count() == 0
    assert round_trip(none, "doc_id", "text", read_file(tokenizer_file("byte_bpe_50k.tiktoken"))).count() == 0
