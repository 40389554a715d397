"""Aligned tokens against the tokenizers' own libraries and a plain walk over each text."""

from __future__ import annotations

from collections import Counter

import pytest

from tailcast.llm.alignment import align_tokenizers
from tailcast.llm.tokens import byte_characters, read_file, tokenizer_file

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def token_ranges(text, first, second):
    """Ids and byte ranges of both tokenizers' tokens; none if one of them doesn't give back the text."""
    if not text:
        return [], []
    of = byte_characters()
    a = [(i, bytes(of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    sides = []
    for tokens in (a, b):
        if b"".join(t for _, t in tokens) != (" " + text).encode():
            return [], []
        at, side = 0, []
        for i, t in tokens:
            side.append((i, at, at + len(t)))
            at += len(t)
        sides.append(side)
    return sides


def expected_alignment(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    documents, counts = [], Counter()
    for key, text in rows:
        a, b = token_ranges(text, first, second)
        groups, low = [], 0
        for cut in sorted({t[2] for t in a} & {t[2] for t in b}):
            groups.append([[t for t in side if low < t[2] <= cut] for side in (a, b)])
            low = cut
        links = [(x[0], y[0]) for own, other in groups for x in own for y in other if x[1] < y[2] and y[1] < x[2]]
        counts.update(links)
        written = ";".join("|".join(",".join(str(t[0]) for t in side) for side in g) for g in groups)
        documents.append((key, len(a), len(b), len(groups), links, written))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (key, a, b, g, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), written)
        for key, a, b, g, links, written in documents
    ]


@pytest.mark.parametrize("pairs_at_once", [1 << 20, 40])
def test_alignment_equals_a_plain_walk(spark, pairs_at_once):
    rows = [
        (None, "the same row twice"), (None, "the same row twice"), (1, None), (2, ""), (3, " "), (4, "  x  y   z \n\n a\tb  "),
        (5, "a sign▁that the model changes"), (6, "漢字 かな" * 50), (7, "<|endoftext|> <s> it's   x\x1c y"),
        (8, "\x00 \x85 \U0001f600ﬁ"), (9, "lines\r\nend. don't; they'll 12345 stay"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, text string, key string").repartition(3)
    found = align_tokenizers(df, "id", "text", read_file(tokenizer_file(BYTE_LEVEL)), read_file(tokenizer_file(PIECES)), pairs_at_once)
    def order(r):
        return r[0] is not None, r[0] or 0

    assert sorted((tuple(r) for r in found.collect()), key=order) == sorted(expected_alignment(rows), key=order)


def test_long_texts_without_spaces_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, "漢字" * 200_000)], "id long, text string")
    files = read_file(tokenizer_file(BYTE_LEVEL)), read_file(tokenizer_file(PIECES))
    row = align_tokenizers(df, "id", "text", *files).first()
    assert row.n_a and row.n_b and row.n_links >= max(row.n_a, row.n_b) and row.groups.count(";") == row.n_groups - 1
    assert align_tokenizers(df.limit(0), "id", "text", *files).collect() == []


def test_tokens_of_a_slice_take_little_memory():
    import tracemalloc

    import numpy as np

    from tailcast.llm.alignment import Alignment, tokenizer_pair

    pair = tokenizer_pair(read_file(tokenizer_file(BYTE_LEVEL)), read_file(tokenizer_file(PIECES)))
    data = np.frombuffer(" ".join(f"word{i * 7919}" for i in range(100_000)).encode(), np.uint8)
    tracemalloc.start()
    found = Alignment(pair, data, np.array([0, len(data)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    tokens = int(found.tokens_a.sum() + found.tokens_b.sum())
    assert len(found.places) == 100_000 and peak < 120 * tokens
