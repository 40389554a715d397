"""Language and licence classifiers: held-out accuracy on the test tables, and odd rows."""

import os
import textwrap

import numpy as np
from pyspark.sql import functions as F

from tailcast.llm.language import identify_language, train_languages
from tailcast.llm.licenses import CONFIRMED, NOTICES, _with_terms, may_be_notice, notices, scan_licenses, train_licenses
from conftest import table_dir


def test_languages_of_held_out_documents(spark):
    documents = spark.read.parquet(os.path.join(table_dir("sf0.01"), "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_languages(documents.where(~held), "doc_id", "text", "lang")
    found = identify_language(documents.where(held & F.col("lang").isNotNull()), "text", model)
    assert found.agg(F.avg((F.col("language") == F.col("row.lang")).cast("int"))).first()[0] > 0.98

    # made up for the test: texts without letters, and a column named like a result
    odd = spark.createDataFrame([(None, "a"), ("", "a"), ("12 !?", "a"), ("the " * 50_000, "a")], "text string, language string")
    rows = [(r.language, r.score) for r in identify_language(odd, "text", model).select("language", "score").collect()]
    assert rows[:3] == [("und", 0.0)] * 3 and rows[3][0] == "en" and 0 < rows[3][1] <= 1


def test_without_labels_every_text_is_undetermined(spark):
    table = spark.createDataFrame([(1, "some text", None)], "id int, text string, lang string")
    model = train_languages(table, "id", "text", "lang")
    assert identify_language(table, "text", model).first().language == "und"


def test_licence_notices(spark):
    # made up for the test: real notices between other lines, and lines that only speak of licences
    rows = [(i, f"Some words here.\n{texts[0]}\nMore words.") for i, texts in enumerate(NOTICES.values())]
    clean = ["He lost his driving licence in the rain.", "", None, "Ask for permission before you enter the old mill.", "word " * 20_000]
    table = spark.createDataFrame(rows + [(100 + i, t) for i, t in enumerate(clean)], "id int, text string").withColumn("family", F.lit(1))
    found = {r.id: r for r in scan_licenses(table, "id", "text").collect()}
    assert [found[i].families for i in range(len(NOTICES))] == [[f] for f in NOTICES]
    assert all(found[i].notices[0].line == 1 for i in range(len(NOTICES)))
    assert all(found[100 + i].families == [] for i in range(len(clean)))


def test_reworded_licence_notices(spark):
    # made up for the test: notices in other words than the known ones
    reworded = {
        "Released under CC BY 4.0.": "cc-by",
        "Available under CC BY-SA 4.0.": "cc-by-sa",
        "Released under CC BY-NC 4.0.": "cc-by-nc",
        "Distributed under the MIT License.": "mit",
        "Available under the Eclipse Public License, version 2.0.": "epl",
        "Released under the GNU Lesser General Public License, version 3.": "lgpl",
        "Distributed under the GNU Affero General Public License, version 3.": "agpl",
        "Released under the GNU General Public License, version 3.": "gpl",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "SPDX-License-Identifier: LGPL-2.1-only": "lgpl",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl",
        "Released under CC BY-ND 4.0.": "cc-by-nd",
        "Released under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "Available under CC BY-NC-ND 4.0.": "cc-by-nc-nd",
        "Distributed under the ISC License.": "isc",
        "Available under CC0 1.0.": "cc0",
        "Distributed under the Unlicense.": "unlicense",
    }
    table = spark.createDataFrame([(t, f"Some words here.\n{t}\nMore words.") for t in reworded], "id string, text string")
    assert {r.id: r.families for r in scan_licenses(table, "id", "text").collect()} == {t: [f] for t, f in reworded.items()}


def test_denied_and_other_licences_are_no_notices(spark):
    # made up for the test: the last line alone is a notice
    texts = ["Not licensed under the MIT License.", "This code is not released under the Apache License, Version 2.0.",
             "Licensed under the Zope Public License, Version 2.0.", "Released under the Artistic License 2.0.",
             "Not licensed under the MIT License.\nLicensed under the Apache License, Version 2.0."]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert [r.families for r in scan_licenses(table, "id", "text").orderBy("id").collect()] == [[], [], [], [], ["apache"]]


def test_licence_classifier_learns_from_every_document(spark):
    # made up for the test: shuffled words of notices; which keys the documents have must not matter
    rng = np.random.default_rng(5)
    words = [t.split() for texts in NOTICES.values() for t in texts if len(t.split()) > 9]
    texts = [" ".join(rng.permutation(words[i % len(words)])[: len(words[i % len(words)]) * 4 // 5]) for i in range(1500)]
    first, second = (
        train_licenses(spark.createDataFrame([(i + shift, t) for i, t in enumerate(texts)], "id long, text string"), "id", "text")
        for shift in (0, 10_000)
    )
    assert np.allclose(first.regression.coefficientMatrix.toArray(), second.regression.coefficientMatrix.toArray(), atol=1e-4)
    assert abs(first.limit - second.limit) < 1e-4


def test_no_paragraph_that_holds_enough_of_a_notice_is_left_out(spark):
    # every known notice without one, two or three neighbouring or distant words
    gone = F.explode(F.array(*[F.array(*[F.lit(i + d) for d in ds]) for i in range(28) for ds in ([0], [0, 1], [0, 5], [0, 1, 2], [0, 4, 9])]))
    words = F.filter(F.transform(F.split("paragraph", " "), lambda x, i: F.when(~F.array_contains("gone", i), x)), lambda x: x.isNotNull())
    known = notices(spark).select("paragraph", F.col("terms").alias("notice")).withColumn("gone", gone)
    cut = _with_terms(known.select("notice", F.array_join(words, " ").alias("paragraph")))
    enough = cut.where(F.size(F.array_intersect("terms", "notice")) / F.size("notice") >= CONFIRMED)
    assert enough.count() > 1000 and enough.where(~may_be_notice(F.lower("paragraph"))).count() == 0


def test_wrapped_licence_notices(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights '
        "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    }
    # made up for the test: the notices as comments in a source file, after a title and a blank line
    rows = [
        (f"{f} {width} {mark}", f, "\n".join(["A small tool", "", *[mark + x for x in textwrap.wrap(t, width)], "", "More words."]))
        for f, t in texts.items() for width in (40, 72, 76, 80) for mark in ("", " * ")
    ]
    found = {r.id: r for r in scan_licenses(spark.createDataFrame(rows, "id string, family string, text string"), "id", "text").collect()}
    assert {i: found[i].families for i, _, _ in rows} == {i: [f] for i, f, _ in rows}
    assert all(len(r.notices) == 1 and r.notices[0].line == 2 for r in found.values())
