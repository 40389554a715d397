"""Removal of passages that earlier documents, or the same one, already hold.

A passage is a run of whole lines with at least ``min_words`` words. Winnowing
finds the repeats: every shortest run of that size picks its smallest line
hash as fingerprint, so two copies of a passage always share one, and runs
whose fingerprint occurs in one place only are done with. The others are
matched by position and extended both ways: shortest runs are taken forwards and
backwards from every line, which together cover a repeated passage to its ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailcast.plans.common import cut_lineage

MIN_WORDS = 50
#: White space of any script; it is trimmed from lines and parts their words.
BLANKS = "\t\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def passage_runs(df: DataFrame, key: str, text: str, min_words: int = MIN_WORDS) -> DataFrame:
    """The shortest runs of at least ``min_words`` words that start or end at each line.

    Columns: ``id``, ``text_hash``, ``fingerprint`` (smallest line hash) and ``at`` (its line), ``run`` (two hashes
    of all lines, which together don't match by chance), ``first`` and ``last`` line. Blank lines count for nothing; lines are compared without
    outer white space, and any run of white space parts two words.
    """
    lines = df.where(F.col(text).isNotNull()).select(
        F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n", -1)).alias("place", "line")
    )
    bare = F.trim("line", F.lit(BLANKS))
    # in lines with single plain spaces only, counting these is much cheaper; the ranges hold no other white space
    odd = F.contains(bare, F.lit("  ")) | bare.rlike(r"[^ -~\u00a1-\u167f\u3001-\ud7ff]")
    spaces = F.length(bare) - F.length(F.replace(bare, F.lit(" "), F.lit("")))
    words = F.when(odd, F.regexp_count(bare, F.lit(f"[^{BLANKS}]+"))).otherwise(spaces + 1)
    lines = lines.where(bare != "").select("id", "text_hash", "place", F.xxhash64(bare).alias("hash"), F.hash(bare).alias("check"), words.cast("bigint").alias("words"))
    lines = lines.repartition("id", "text_hash").distinct()  # repeated rows are one document; dealt out once for all that follows
    document = Window.partitionBy("id", "text_hash")
    lines = lines.withColumn("end", F.sum("words").over(document.orderBy("place")))
    lines = lines.withColumn("start", F.col("end") - F.col("words"))

    forwards = document.orderBy("start").rangeBetween(0, min_words - 1)
    backwards = document.orderBy("end").rangeBetween(1 - min_words, 0)
    for side, frame in (("ahead", forwards), ("behind", backwards)):
        lines = lines.withColumns(
            {
                f"{side}_fingerprint": F.min("hash").over(frame),
                f"{side}_at": F.min_by("place", "hash").over(frame),
                f"{side}_hashes": F.collect_list(F.struct("hash", "check")).over(frame),
                f"{side}_size": F.sum("words").over(frame),
                f"{side}_first": F.min("place").over(frame),
                f"{side}_last": F.max("place").over(frame),
            }
        )
    names = ("fingerprint", "at", "hashes", "size", "first", "last")
    both = F.array(*[F.struct(*[F.col(f"{side}_{n}").alias(n) for n in names]) for side in ("ahead", "behind")])
    runs = lines.select("id", "text_hash", F.explode(both).alias("r")).select("id", "text_hash", "r.*").where(F.col("size") >= min_words)
    return runs.select("id", "text_hash", "fingerprint", "at", F.struct(F.xxhash64("hashes"), F.hash("hashes.check")).alias("run"), "first", "last")


def repeated_lines(df: DataFrame, key: str, text: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines of passages that occur earlier: ``id``, ``text_hash`` and ``ranges`` of lines (``first`` and ``last``, from 0) in order.

    Earlier means in a document with a smaller key (null first), or further up
    in the same one without overlap. Ranges neither overlap nor touch.
    """
    runs = cut_lineage(passage_runs(df, key, text, min_words))
    place = F.xxhash64("id", "text_hash", "at")
    shared = runs.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high")
    runs = runs.join(shared.select("fingerprint"), "fingerprint", "left_semi").drop("fingerprint", "at")

    origin = runs.groupBy("run").agg(F.min(F.struct("id", "text_hash", "first", "last")).alias("origin"), F.count("*").alias("times"))
    origin = cut_lineage(origin.where("times > 1").drop("times"))
    same = F.col("id").eqNullSafe(F.col("origin.id")) & (F.col("text_hash") == F.col("origin.text_hash"))
    later = runs.join(origin, "run").where(~same | (F.col("first") > F.col("origin.last")))

    document = ["id", "text_hash"]
    in_order = Window.partitionBy(*document).orderBy("first")
    later = later.groupBy(*document, "first").agg(F.max("last").alias("last"))
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    later = later.withColumn("fresh", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    later = later.withColumn("range", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = later.groupBy(*document, "range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy(*document).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges"))


def _lines_between(text: Column, ranges: Column) -> Column:
    """A text without the lines in ``ranges``, put together from the slices between them."""
    starts = F.concat(F.array(F.lit(0)), F.transform(ranges, lambda r: r["last"] + 1))
    lines = F.split(text, "\n", -1)
    stops = F.concat(F.transform(ranges, lambda r: r["first"]), F.array(F.lit(2**31 - 1)))
    # as a field of a lambda's argument the text is split once, not once for each slice
    whole = F.array(F.struct(lines.alias("lines"), starts.alias("starts"), stops.alias("stops")))
    kept = F.transform(whole, lambda w: F.flatten(F.zip_with(w["starts"], w["stops"], lambda a, b: F.slice(w["lines"], a + 1, b - a))))
    return F.array_join(kept[0], "\n")


def drop_repeated_passages(df: DataFrame, key: str, text: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every line run of at least ``min_words`` words that occurs earlier in the table.

    Returns ``row`` (the input row as a struct), ``text`` (what is left, the lines in
    order) and ``removed_lines``. Each passage stays where it occurs first. Every row stays:
    a text that holds nothing new becomes empty, a null text stays null, and texts
    without repeats don't change. Rows with equal key and text count as one document.
    """
    repeated = repeated_lines(df, key, text, min_words)
    rows = df.select(F.struct("*").alias("row"), F.xxhash64(text).alias("row_hash"))
    same = F.col("row")[key].eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")) & F.col("row")[text].isNotNull()
    whole = F.col("row")[text]
    removed = F.aggregate("ranges", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return rows.join(repeated, same, "left").select(
        "row",
        F.when(F.col("ranges").isNull(), whole).otherwise(_lines_between(whole, F.col("ranges"))).alias("text"),
        F.coalesce(removed, F.lit(0)).alias("removed_lines"),
    )
