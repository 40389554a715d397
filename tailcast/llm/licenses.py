"""Licence notices in documents, found by a trained paragraph classifier.

A multinomial logistic regression over word pairs and single words of the
known notices sorts each paragraph into a licence family or ``unknown``. A
prediction counts only above a probability that paragraphs without a notice almost
never reach, and only if the paragraph also holds most of a known notice of that family and the words that tell
the family from its neighbours.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcast.plans.common import cut_lineage

UNKNOWN = "unknown"
#: Paragraphs that a task takes at least in the fit, which passes over them dozens of times.
TASK_PARAGRAPHS = 50_000
#: Share of a known notice's words and word pairs that a paragraph must hold.
CONFIRMED = 0.7
#: Paragraphs without a notice that may pass the probability limit, as a share of all lines.
FALSE_ALARMS = 0.001

#: Usual wordings of licence notices by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Distributed under the terms of the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Licensed under the MIT License. See LICENSE for details.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 2 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1 or later.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Licensed under the GNU LGPL v3.",
        "Released under the GNU Lesser General Public License, version 2 or later.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "SPDX-License-Identifier: LGPL",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "Licensed under the GNU AGPL v3.",
        "Released under the GNU Affero General Public License, version 2 or later.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "SPDX-License-Identifier: AGPL",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "epl": [
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
        "SPDX-License-Identifier: Unlicense",
    ],
    "cc0": [
        "Released under CC0 1.0.",
        "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
}

#: What tells a family from its neighbours, as a pattern over lower-case words with one space between; a notice must hold it.
MARKS = {
    "apache": "apache",
    "mit": "mit|permission is hereby granted",
    "gpl": "gpl|gnu general public",
    "lgpl": "lgpl|(lesser|library) general public",
    "agpl": "agpl|affero",
    "bsd": "bsd|redistribution and use",
    "mpl": "mpl|mozilla",
    "epl": "epl|eclipse",
    "isc": "isc|permission to use",
    "unlicense": "unlicense|unencumbered",
    "cc0": "cc0|public domain dedication",
    "cc-by": "(by|attribution)(?! (sa|nc|nd|sharealike|noncommercial|noderivatives))",
    "cc-by-sa": "by sa|attribution sharealike",
    "cc-by-nc": "(by nc|attribution noncommercial)(?! (sa|nd|sharealike|noderivatives))",
    "cc-by-nd": "by nd|attribution noderivatives",
    "cc-by-nc-sa": "by nc sa|attribution noncommercial sharealike",
    "cc-by-nc-nd": "by nc nd|attribution noncommercial noderivatives",
}
#: Words that deny a licence, as in "not licensed under"; a run of lines that holds them shows none.
DENIED = r"\b(not|never|no longer)( \w+)? (licensed|released|distributed|available|published|covered|offered)( \w+)? (under|by)\b"


def _words(paragraph: Column) -> Column:
    """Lower-case words of a paragraph; anything but letters and digits parts them."""
    return F.split(F.trim(F.regexp_replace(F.lower(paragraph), r"[^\p{L}\p{N}]+", " ")), " ")


def _with_terms(df: DataFrame) -> DataFrame:
    """Adds ``terms``, the distinct words and word pairs of ``paragraph``."""
    words = df.withColumn("words", _words(F.col("paragraph")))
    after = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.zip_with(F.slice("words", 1, F.size(after)), after, lambda a, b: F.concat_ws(" ", a, b))
    return words.withColumn("terms", F.array_distinct(F.concat("words", pairs))).drop("words")


def notices(spark: SparkSession) -> DataFrame:
    """``family``, ``paragraph`` and ``terms`` of the known notices."""
    rows = [F.struct(F.lit(f).alias("family"), F.lit(t).alias("paragraph")) for f, texts in NOTICES.items() for t in texts]
    return _with_terms(spark.range(1).select(F.explode(F.array(*rows)).alias("n")).select("n.*"))


def needed_words(notice: str) -> list[list[str]]:
    """Groups of a notice's words; a paragraph with no word of one group can't hold ``CONFIRMED`` of its terms."""
    words = re.findall(r"[^\W_]+", notice.lower())
    terms = {(w,) for w in words} | set(zip(words, words[1:]))
    groups, group = [], []
    for word in sorted(set(words), key=lambda w: (-len(w), w)):  # long words are rare, so they are looked for first
        group.append(word)
        if sum(not set(t) & set(group) for t in terms) / len(terms) < CONFIRMED:
            groups.append(group)
            group = []
    return groups


def may_be_notice(low: Column) -> Column:
    """Whether a lower-case paragraph has a word of every group that some known notice needs."""

    def any_of(group: list[str]) -> Column:
        return functools.reduce(Column.__or__, [F.contains(low, F.lit(w)) for w in group])

    known = [functools.reduce(Column.__and__, map(any_of, needed_words(t))) for texts in NOTICES.values() for t in texts]
    return functools.reduce(Column.__or__, known)


def _passages(df: DataFrame, text: str) -> DataFrame:
    """Runs of neighbouring lines that may hold a notice: ``id``, ``line``, ``last`` line and ``paragraph``.

    From each line that isn't blank, runs go on line by line until they hold as many further words as the longest
    known notice, or to the next blank line; so a notice is whole in one of them however it is wrapped. Only those that
    may be a notice are dealt out as rows.
    """
    longest = max(len(re.findall(r"[^\W_]+", t)) for texts in NOTICES.values() for t in texts)
    # a match at each start of a line; its group is the line and the words after it, with one line end at most between two
    further = r"(?:[^\p{L}\p{N}\n]*\n?[^\p{L}\p{N}\n]*[\p{L}\p{N}]+){0,%d}" % (longest - 1)
    ahead = F.regexp_extract_all(text, F.lit(rf"(?md)^(?=([^\n]*{further}))"), F.lit(1))
    starts = F.transform(ahead, lambda x, i: F.struct(i.alias("line"), x.alias("ahead"), F.lower(x).alias("low")))
    starts = F.filter(starts, lambda x: may_be_notice(x["low"]))
    lines = df.select("id", F.explode(starts).alias("s")).select("id", "s.line", F.split("s.ahead", "\n").alias("lines"))
    lines = lines.where(F.col("lines")[0].rlike(r"[\p{L}\p{N}]"))
    runs = lines.select("id", "line", "lines", F.explode(F.sequence(F.lit(1), F.size("lines"))).alias("n"))
    paragraph = F.array_join(F.slice("lines", 1, F.col("n")), "\n")
    return runs.select("id", "line", (F.col("line") + F.col("n") - 1).alias("last"), paragraph.alias("paragraph"))


def _named(paragraph: str, family: str) -> Column:
    """Whether a paragraph holds what tells the family from others, and doesn't deny the licence."""
    words = F.array_join(_words(F.col(paragraph)), " ")
    marked = [(F.col(family) == f) & words.rlike(rf"\b({mark})\b") for f, mark in MARKS.items()]
    return functools.reduce(Column.__or__, marked) & ~words.rlike(DENIED)


def _overlap(terms: str, notice: str) -> Column:
    """Share of a notice's terms that a paragraph holds."""
    return F.size(F.array_intersect(terms, notice)) / F.size(notice)


@dataclass
class LicenseClassifier:
    """Terms it looks at, the fitted regression, its families by index, and the least probability that counts."""

    terms: CountVectorizerModel
    regression: LogisticRegressionModel
    families: list[str]
    limit: float

    def predict(self, paragraphs: DataFrame, least: float = 0.0) -> DataFrame:
        """Adds the best ``family`` other than ``unknown`` and its ``probability``, where it is over ``least``."""
        scored = self.regression.transform(self.terms.transform(paragraphs))
        chance = vector_to_array("probability")
        # one cheap test on every paragraph; the families are compared on what passes
        scored = scored.where(chance[self.families.index(UNKNOWN)] < 1 - least)
        known = [F.struct(chance[i].alias("p"), F.lit(f).alias("f")) for i, f in enumerate(self.families) if f != UNKNOWN]
        scored = scored.withColumn("best", F.array_max(F.array(*known)))
        scored = scored.select(*paragraphs.columns, F.col("best.f").alias("family"), F.col("best.p").alias("probability"))
        return scored.where(F.col("probability") > least)


def _likely(df: DataFrame, key: str, text: str) -> DataFrame:
    """All passages that may hold a notice, with their terms; ``id`` is a document's key and the hash of its text."""
    rows = df.select(F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("copy")).alias("id"), F.col(text).alias("text"))
    return cut_lineage(_with_terms(_passages(rows.where("text IS NOT NULL"), "text")))


def train_licenses(df: DataFrame, key: str, text: str, passages: DataFrame | None = None) -> LicenseClassifier:
    """Fit the classifier on the known notices, whole and cut short, against paragraphs of ``df``.

    Every paragraph of every document that may be a notice by its words is of the unknown class, unless it shares a line with
    one that holds half of a known notice; all others never reach the classifier. Half of these set the probability limit and take no part
    in the fit. ``passages`` are those of :func:`_likely`, if they are at hand.
    """
    spark = df.sparkSession
    known = cut_lineage(notices(spark))
    vocabulary = sorted(r[0] for r in known.select(F.explode("terms")).distinct().collect())  # bounded by NOTICES
    passages = _likely(df, key, text) if passages is None else passages
    notice = F.broadcast(known.select(F.col("terms").alias("notice")))
    alike = passages.join(notice, _overlap("terms", "notice") >= 0.5, "left_semi")
    alike = alike.select(F.col("id").alias("near"), F.col("line").alias("first_line"), F.col("last").alias("last_line"))
    touching = (F.col("id") == F.col("near")) & (F.col("line") <= F.col("last_line")) & (F.col("last") >= F.col("first_line"))
    others = passages.join(alike, touching, "left_anti")
    others = others.groupBy("paragraph").agg(F.count("*").alias("n"), F.first("terms").alias("terms"))
    others = cut_lineage(others.withColumn("held", F.xxhash64("paragraph") % 2 == 0))

    words = F.size(F.split("paragraph", " "))
    shorter = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.least(F.lit(3), words - 3))))
    cut = known.select("family", "paragraph", shorter.alias("n")).select(
        "family", F.array_join(F.slice(F.split("paragraph", " "), F.col("n") + 1, words), " ").alias("paragraph")
    )
    rest = others.where("NOT held").select(F.lit(UNKNOWN).alias("family"), "paragraph", "terms")
    nothing = spark.range(1).select(F.lit(UNKNOWN).alias("family"), F.lit("").alias("paragraph"))
    terms = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features").setBinary(True)
    training = _with_terms(cut.unionByName(nothing)).unionByName(rest)
    tasks = rest.count() // TASK_PARAGRAPHS + 1
    index = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(training)
    sizes = training.groupBy("family").agg((1 / F.sqrt(F.count("*"))).alias("weight"))
    training = cut_lineage(terms.transform(index.transform(training.join(F.broadcast(sizes), "family"))).select("features", "label", "weight").coalesce(tasks))
    fitted = LogisticRegression(regParam=0.001, maxIter=60, weightCol="weight", family="multinomial").fit(training)
    classifier = LicenseClassifier(terms, fitted, index.labels, 0.5)
    alarms = cut_lineage(classifier.predict(others.where("held"), classifier.limit).select("probability", "n"))
    heard = alarms.agg(F.sum("n")).first()[0] or 0
    lines = df.agg(F.sum(F.regexp_count(text, F.lit(r"(?md)^[^\p{L}\p{N}\n]*[\p{L}\p{N}]")))).first()[0] or 0
    allowed = FALSE_ALARMS * lines / 2  # half of the paragraphs are held back
    if heard > allowed:
        classifier.limit = alarms.agg(F.percentile("probability", F.lit(1 - allowed / heard), F.col("n"))).first()[0]
    return classifier


def _shortest(found: Column) -> Column:
    """Of the found runs of lines (sorted by text, family and line) that overlap, the shortest."""

    def add(kept: Column, x: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        apart = last.isNull() | (last["copy"] != x["copy"]) | (last["family"] != x["family"]) | (last["last"] < x["line"])
        shorter = x["last"] - x["line"] < last["last"] - last["line"]
        before = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(apart, F.concat(kept, F.array(x))).when(shorter, F.concat(before, F.array(x))).otherwise(kept)

    return F.aggregate(found, F.slice(found, 1, 0), add)


def scan_licenses(df: DataFrame, key: str, text: str, classifier: LicenseClassifier | None = None) -> DataFrame:
    """Licence notices of every document, on one line or wrapped over several, looked for in its whole text.

    Returns one row per key: the key column, ``families`` (found families in
    order) and ``notices`` (first ``line`` from 0, ``family``, ``probability``, ``overlap`` with the closest known notice, and
    the ``paragraph``, the shortest run of lines that shows the notice). Both are empty without a notice, as for null and
    empty texts. Repeated keys count as one document.
    """
    passages = _likely(df, key, text)
    classifier = classifier or train_licenses(df, key, text, passages)
    rows = df.select(F.col(key).alias("id"))
    likely = classifier.predict(passages, classifier.limit).where(_named("paragraph", "family"))
    known = notices(df.sparkSession).select(F.col("family"), F.col("terms").alias("notice"))
    found = likely.join(F.broadcast(known), "family").withColumn("overlap", _overlap("terms", "notice"))
    found = found.where(F.col("overlap") >= CONFIRMED).groupBy("id", "line", "last", "family", "probability", "paragraph")
    found = found.agg(F.max("overlap").alias("overlap"))
    run = F.struct("id.copy", "family", "line", "last", "probability", "overlap", "paragraph")
    found = found.groupBy(F.col("id.id").alias("found_id")).agg(F.array_sort(F.collect_set(run)).alias("runs"))
    names = ("line", "family", "probability", "overlap", "paragraph")
    notice = F.transform(_shortest(F.col("runs")), lambda x: F.struct(*[x[n].alias(n) for n in names]))
    found = found.select("found_id", F.array_sort(F.array_distinct(notice)).alias("notices"))
    every = rows.select("id").distinct().join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
    empty = F.array().cast(found.schema["notices"].dataType)
    every = every.select("id", F.coalesce("notices", empty).alias("notices"))
    families = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"])))
    return every.select(F.col("id").alias(key), families.alias("families"), "notices")
