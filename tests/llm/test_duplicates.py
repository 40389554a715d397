"""Repeated passages and near duplicates against brute force on small invented tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from tailcast.llm.line_dedup import drop_repeated_passages
from tailcast.llm.near_vectors import near_vectors
from tailcast.llm.sharding import shuffled_shards
from tailcast.llm.simhash import fingerprint, fingerprint_links, near_duplicates
from tailcast.llm.topk import top_products


def passages_left(documents, size):
    """What is left of each text: every run of ``size`` words or more that is found earlier goes."""
    seen, out = {}, {}
    split = {k: [(i, x.strip(" ")) for i, x in enumerate(t.split("\n")) if x.strip(" ")] for k, t in documents.items()}
    spans = []
    for k in sorted(documents):
        lines = split[k]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(x for _, x in lines[a : b + 1])
                if sum(x.count(" ") + 1 for x in run) >= size:
                    spans.append((k, lines[a][0], lines[b][0], run))
                    seen.setdefault(run, (k, lines[a][0], lines[b][0]))
    for k, text in documents.items():
        gone = set()
        for d, a, b, run in spans:
            first = seen[run]
            if d == k and (first[0] != k or a > first[2]):
                gone |= set(range(a, b + 1))
        out[k] = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(1)
    lines = [" ".join(rng.choice("abcdefgh") for _ in range(rng.choice([1, 3, 5, 8, 12]))) for _ in range(14)] + ["", "  "]
    documents = {i: "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 9))) for i in range(80)}
    documents[90] = documents[3]
    rows = [(i, t, 0, "x") for i, t in documents.items()] + [(91, None, 0, "x"), (92, "", 0, "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, places int, run string")
    found = drop_repeated_passages(table, "doc_id", "text", min_words=10).select("row.doc_id", "text", "row.places").collect()
    said = {r.doc_id: [x for x in (r.text or "").split("\n") if x.strip()] for r in found}  # blank lines don't matter
    wanted = passages_left(documents, 10) | {91: "", 92: ""}
    assert said == {i: [x for x in t.split("\n") if x.strip()] for i, t in wanted.items()}
    assert next(r.text for r in found if r.doc_id == 91) is None
    assert len(found) == len(rows)


def test_a_text_of_many_repeated_lines_is_cut_in_one_go(spark):
    lines = [f"line {i} of a long list" for i in range(100_000)]
    between = [x for i, x in enumerate(lines) for x in ([x, f"new {i}"] if i % 20 == 19 else [x])]
    table = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(between))], "id int, text string")
    left = {r.id: (r.text, r.removed_lines) for r in drop_repeated_passages(table, "id", "text").select("row.id", "text", "removed_lines").collect()}
    assert left == {1: ("\n".join(lines), 0), 2: ("\n".join(f"new {i}" for i in range(19, 100_000, 20)), 100_000)}


def test_null_and_repeated_keys_keep_their_first_passage(spark):
    text = " ".join("abcdefghijkl")
    rows = [(None, text), (1, text), (1, text), (2, "new")]
    found = drop_repeated_passages(spark.createDataFrame(rows, "id int, text string"), "id", "text", min_words=10)
    assert sorted(r.text for r in found.collect()) == sorted(["", "", text, "new"])


def test_passages_match_across_line_ends_and_tabs(spark):
    lines = [" ".join(f"{a}{i}" for i in range(6)) for a in "abc"]
    tabbed = "\t".join(f"t{i}" for i in range(12))
    rows = [(1, "\n".join(lines)), (2, "\r\n".join(lines) + "\r\nnew"), (3, tabbed), (4, tabbed + "\nnew"), (5, "few     words"), (6, "few     words")]
    found = drop_repeated_passages(spark.createDataFrame(rows, "id int, text string"), "id", "text", min_words=6)
    assert {r.id: r.text for r in found.select("row.id", "text").collect()} == dict(rows) | {2: "new", 4: "new"}


def test_links_of_fingerprints_equal_all_pairs(spark):
    rng = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))) for _ in range(6)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"))
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {(r.a, r.b) for r in found.collect()} == wanted and len(wanted) > 100


def test_fingerprint_hashes_as_spark_does(spark):
    one = spark.range(1).select(F.xxhash64(F.lit("é a b")).alias("h")).first().h
    assert fingerprint("\té  A\nb") == one & (1 << 64) - 1
    assert fingerprint("") == fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("a b") == fingerprint("A  B") != 0


def test_groups_of_near_duplicates(spark):
    rng = random.Random(4)
    text = " ".join("".join(rng.choice("abcdefg") for _ in range(6)) for _ in range(3000))
    other = " ".join("".join(rng.choice("hijklmn") for _ in range(6)) for _ in range(50))
    rows = [(7, text), (3, text), (9, text + " end"), (5, other), (1, None), (2, ""), (None, "alone here now")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("fingerprint", F.lit("x"))
    found = {r.doc_id: r.component_id for r in near_duplicates(table, "doc_id", "text").collect()}
    assert found == {7: 3, 3: 3, 9: 3, 5: 5, 1: 1, 2: 1, None: None}
    assert near_duplicates(table.limit(0), "doc_id", "text").count() == 0


def vectors():
    """Random vectors with close, equal, scaled and unusable ones among them."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 24))
    near = base[:60] + rng.normal(size=(60, 24)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, base[:5], base[:5] * 3]))]
    return rows + [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [float("nan")] * 24), (1004, [None] + [1.0] * 23), (1005, [1.0, 2.0]), (None, [1.0] * 24)]


def test_near_vectors_equal_brute_force(spark):
    rows = vectors()
    found = {r.id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, "id bigint, v array<double>"), "id", "v").collect()}
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i is not None and i < 1000}
    matrix = np.stack(list(good.values()))
    links = matrix @ matrix.T >= 0.9 - 1e-12
    assert [found[i][0] for i in good] == (links.sum(axis=1) - 1).tolist()
    component = np.arange(len(good))
    for _ in range(20):
        component = np.where(links, component[None, :], 10**9).min(axis=1)
    assert [found[i][1] for i in good] == component.tolist()
    assert all(found[i] == (0, i) for i in range(1000, 1006)) and found[None] == (0, None)


def test_top_products_equal_brute_force(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, "id bigint, v array<double>")
    found = [tuple(r) for r in top_products(table, "id", "v", F.col("id") % 50 == 0, k=7).collect()]
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows if i is not None and i < 1003 and v}
    wanted = []
    for q in [i for i in whole if i % 50 == 0]:
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        wanted += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(found) == sorted(wanted)


def test_shards_are_even_gapless_and_reproducible(spark):
    for rows in (0, 1, 5, 23, 1000):
        table = spark.range(rows).withColumn("bucket", F.lit(None).cast("int"))
        found = shuffled_shards(table, ["id"], 7, seed=1).collect()
        slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(7)}
        assert all(v == list(range(len(v))) for v in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert sorted(r.row_number for r in found) == list(range(rows))
    again = shuffled_shards(table.repartition(5), ["id"], 7, seed=1).collect()
    assert {r.id: (r.shard, r.slot) for r in again} == {r.id: (r.shard, r.slot) for r in found}
    assert [r.id for r in sorted(found, key=lambda r: (r.shard, r.slot))] != sorted(r.id for r in found)
