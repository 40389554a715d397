"""Stages of the corpus pipeline on small invented tables."""

import base64
import random

import corpus_pipeline


def invented_languages(texts, words):
    """Made up for the test: texts in three languages, each with few syllables of its own."""
    rng = random.Random(5)
    syllables = {"x1": "ab cad eb fac", "x2": "lin mok pol nik", "x3": "ruz sut vow trz"}
    return {k: [" ".join("".join(rng.choices(v.split(), k=2)) for _ in range(words)) for _ in range(texts)] for k, v in syllables.items()}


def test_garbage_goes_and_clean_text_in_three_languages_stays(spark):
    rng, texts = random.Random(5), invented_languages(31, 400)
    rows = [(100 * i + j, t, k) for i, (k, ts) in enumerate(texts.items()) for j, t in enumerate(ts[:30])]
    rows += [(1000, "\n".join(ts[30] for ts in texts.values()), None)]
    garbage = [(1001, "12 !?", None), (1002, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=3000)), "x1")]
    garbage += [(1003, base64.b64encode(rng.randbytes(2000)).decode(), "x2"), (1004, rng.randbytes(500).hex(), None), (1005, None, "x3"), (1006, "", None)]
    table = spark.createDataFrame(rows + garbage, "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()}
    assert kept == {r[0] for r in rows}


def test_all_stages_follow_one_another(spark, tmp_path):
    texts = invented_languages(20, 300)
    rows = [(100 * i + j, t, k, "s", len(t)) for i, (k, ts) in enumerate(texts.items()) for j, t in enumerate(ts)]
    rows += [(900, rows[0][1], "x1", "s", 0), (901, None, None, None, None), (902, "zq0 " * 3, None, "s", 12)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r[0] for r in rows[:60]} <= {p.doc_id for p in pieces} <= {r[0] for r in rows[:60]} | {900, 902}
    empty = tmp_path / "none"
    spark.createDataFrame([], schema).write.parquet(str(empty / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).collect() == []


def test_repeated_row_stays_once(spark):
    rng = random.Random(6)
    text, other = (" ".join("".join(rng.choices(v, k=6)) for _ in range(3000)) for v in ("abcdefg", "hijklmn"))
    table = spark.createDataFrame([(1, text), (1, text), (2, text + " end"), (3, other)], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, text), (3, other)]
