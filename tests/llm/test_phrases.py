"""Collocations and benchmark passages against plain Python over whole texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tailcast.llm import collocations
from tailcast.llm.collocations import mine_collocations
from tailcast.llm.contamination import find_contamination


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def invented_text(rng, words, size):
    """Text made up for the test: random words with marks, double spaces, tabs and line ends between."""
    return "".join(rng.choice(words) + rng.choice([" "] * 12 + ["  ", "\t", ", ", ".\n", "\r\n", ";"]) for _ in range(size))


def expected_collocations(rows, most, least, within):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        gone = {
            p[i : i + size] for p, n in candidates.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if 100 * n >= within * candidates[p[i : i + size]]
        }
        scored = []
        for p in candidates.keys() - gone:
            a = candidates[p]
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        total = sum(n for p, n in found.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, r, total, -s) for i, (s, a, p, left, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("most", [5, 1000])
def test_collocations_equal_plain_counts(spark, most):
    rng = random.Random(3)
    words = ["Der", "der", "é", "É", "of", "the", "Ab", "x\x00y", "z z", *"klmnop"]
    rows = [(rng.choice(["de", "en", "a b\n", None]), invented_text(rng, words, 400)) for _ in range(60)]
    rows += [("de", "hot pair " + rng.choice("qrstuvw") + " " + rng.choice("abcdef")) for _ in range(3000)]  # most suffixes start alike
    rows += [("en", None), ("en", ""), (None, " .\t"), ("en", "one")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(7)
    got = sorted(tuple(r) for r in mine_collocations(df, "text", "lang", most).collect())
    assert got == expected_collocations(rows, most, 30, 80) and got


def test_common_words_are_not_sent_once_more_for_every_task(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"frequent{i}" for i in range(60)]
    df = spark.createDataFrame([("en", " ".join(rng.choices(words, k=20_000)))], "lang string, text string")
    counted, sent, found = collocations._counted, [], []

    def measured(routed, *rest):
        sizes = [F.octet_length(c) for c in ("letters", "ends", "places", "counts")]
        sent.append(routed.agg(F.sum(sum(sizes))).first()[0])
        return counted(routed, *rest)

    monkeypatch.setattr(collocations, "_counted", measured)
    for suffixes in (1 << 20, 40):
        monkeypatch.setattr(collocations, "ROUTE_SUFFIXES", suffixes)
        found.append(sorted(tuple(r) for r in collocations.phrase_counts(df, "text", "lang", 5).collect()))
    assert found[0] == found[1] and sent[1] < 1.1 * sent[0], sent


def test_an_empty_table_has_no_collocations(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string"), "text", "lang", 10).collect() == []


def expected_hits(text, items, size):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    hit, found = set(), set()
    for item, passage in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(passage))
        length = min(size, len(own))
        windows = {tuple(own[i : i + length]) for i in range(len(own) - length + 1)} if own else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("item_bytes", [1 << 25, 300])
def test_hit_words_equal_a_plain_search(spark, item_bytes):
    rng = random.Random(5)
    words = ["a", "B", "b", "É", "é", "7", "x-y", "don't"]
    items = [(i, invented_text(rng, words, rng.choice([1, 2, 5, 9, 10, 11, 25]))) for i in range(40)]
    items += [(3, "a second text of one id"), (None, "no id at all"), (50, None), (51, "?!"), (52, "")]
    texts = [invented_text(rng, words, rng.randrange(60)) + (rng.choice(items)[1] or "") + " b" for _ in range(150)]
    texts += [None, "", "...", "no id at all", items[5][1], items[5][1].upper(), "a" * 100_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x")] * 2
    df = spark.createDataFrame(rows, "id long, text string, items string")
    benchmark = spark.createDataFrame(items, "id long, text string")
    got = find_contamination(df, "id", "text", benchmark, "id", "text", item_bytes=item_bytes).collect()
    assert sorted((str(r.id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted((str(i), *expected_hits(t, items, 10)) for i, t, _ in rows)


def test_passages_of_long_texts_and_empty_tables(spark):
    item = " ".join(f"w{i}" for i in range(12))
    df = spark.createDataFrame([(1, "fill " * 1_500_000 + item + " fill" * 9)], "id long, text string")
    items = spark.createDataFrame([("q", item)], "id string, text string")
    row = find_contamination(df, "id", "text", items, "id", "text").first()
    assert (row.n_words, row.n_hit, row["items"]) == (1_500_021, 12, ["q"])
    assert [(s.first, s.stop) for s in row.spans] == [(1_500_000, 1_500_012)]
    row = find_contamination(df, "id", "text", items.limit(0), "id", "text").first()
    assert (row.n_words, row.n_hit, row["items"]) == (1_500_021, 0, [])
    assert find_contamination(df.limit(0), "id", "text", items, "id", "text").collect() == []
