"""Find licence notices inside documents, in built-in functions only.

Each text is cut into overlapping windows of word shingles. MinHash bands of
the windows retrieve notices from a template table, and the share of a
notice's shingles that the window really contains decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import stored

SHINGLE_WORDS = 5
#: Share of a notice's shingles that a window must contain.
CONTAINMENT = 0.8
#: Chance that the bands retrieve a notice that a window contains.
RECALL = 0.9999

#: Common licence notices, as authors put them into their files.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("all-rights-reserved", "All rights reserved"),
    (
        "GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions",
    ),
    (
        "GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version.",
    ),
    (
        "LGPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU Library General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version.",
    ),
    (
        "LGPL-2.1",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your"
        " option) any later version.",
    ),
    (
        "LGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    (
        "AGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    (
        "BSD-2-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE"
        " IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
    ),
    (
        "BSD-3-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the"
        " name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
        " derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE"
        " COPYRIGHT HOLDERS AND CONTRIBUTORS",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    # Titles of the full texts.
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]


def words_of(text: Column) -> Column:
    """Lower-case words; signs around them do not count, those inside do."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.'\-/][\p{L}\p{N}]+)*"), F.lit(0))


def _shingles(words: str, n: str) -> Column:
    """Hashes of ``n`` words in a row; ``words`` holds word hashes. ``n`` names an int column or is a number."""
    return F.expr(f"transform(sequence(0, size({words}) - {n}), i -> xxhash64(slice({words}, i + 1, {n})))")


def _span(shingles: int) -> int:
    """The window class of a notice: its shingles, rounded up to a power of two."""
    return 1 << (shingles - 1).bit_length()


def bands(span: int) -> int:
    """MinHash bands of one hash each that retrieve a contained notice with chance ``RECALL``.

    A window has 2 * span shingles, and a notice more than span / 2, so the
    Jaccard similarity of a match has a lower bound.
    """
    fewest = span // 2 + 1 if span > 1 else 1
    common = math.ceil(CONTAINMENT * fewest)
    similar = common / (2 * span + fewest - common)
    return math.ceil(math.log(1 - RECALL) / math.log(1 - similar))


def template_table(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Notices with their shingles: ``license``, ``width`` and ``marks``.

    ``width`` is the words in a shingle; a notice with fewer than
    ``SHINGLE_WORDS`` words is one shingle.
    """
    rows = spark.createDataFrame(templates, "license string, notice string")
    rows = rows.withColumn("words", F.transform(words_of(F.col("notice")), lambda w: F.xxhash64(w)))
    rows = rows.withColumn("width", F.least(F.size("words"), F.lit(SHINGLE_WORDS))).filter("width > 0")
    return rows.withColumn("marks", F.array_distinct(_shingles("words", "width"))).select("license", "width", "marks")


def _anchors(notice: str) -> set[str]:
    """Words of which a text must hold at least one to contain the notice.

    Longest words first, until the shingles without any of them are too few
    to reach ``CONTAINMENT``.
    """
    import re

    words = re.findall(r"[^\W_]+(?:[.'\-/][^\W_]+)*", notice.lower())
    width = min(len(words), SHINGLE_WORDS)
    shingles = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
    left, chosen = set(shingles), set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if len(left) < CONTAINMENT * len(shingles):
            break
        chosen.add(word)
        left = {s for s in left if word not in s}
    return chosen


def _min_hashes(marks: Column, count: int) -> Column:
    """The smallest of each of ``count`` hash functions over a set of shingles."""

    def least(n: int) -> Column:
        return F.array_min(F.transform(marks, lambda x: F.xxhash64(x, F.lit(n))))

    return F.array(*[least(n) for n in range(count)])


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Notices that documents contain: one row per document and licence.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``license``,
    ``containment`` (the best share of a notice's shingles in one window) and
    ``first_word`` (where the first such window starts). Null and empty texts
    contain nothing; rows that share a ``doc_id`` are reported together.
    """
    templates = TEMPLATES if templates is None else templates
    spark = docs.sparkSession
    table = template_table(spark, templates)
    known = [t.asDict() for t in table.collect()]  # the template table, which the caller passes in
    for t in known:  # notices can differ in a version only; a match must show what sets it apart from each like it
        rivals = [set(o["marks"]) for o in known if o["license"] != t["license"] and set(o["marks"]) & set(t["marks"])]
        t["own"] = [sorted(apart) for o in rivals if (apart := set(t["marks"]) - o)]
    anchors = sorted(set().union(*[_anchors(t[1]) for t in templates]))
    result = "doc_id {}, license string, containment double, first_word long".format(docs.schema["doc_id"].dataType.simpleString())
    if not known:
        return spark.createDataFrame([], result)
    lowered = docs.select("doc_id", "text", F.lower("text").alias("lowered"))
    possible = lowered.filter(" OR ".join(f"contains(lowered, '{a.replace(chr(39), chr(39) * 2)}')" for a in anchors))
    possible = stored(possible.select("doc_id", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words")))
    found = None
    for width, span in sorted({(t["width"], _span(len(t["marks"]))) for t in known}):
        own = [(t["license"], t["marks"], t["own"]) for t in known if (t["width"], _span(len(t["marks"]))) == (width, span)]
        count = bands(span)
        wanted = spark.createDataFrame(own, "license string, marks array<long>, own array<array<long>>")
        wanted = wanted.select("license", "marks", "own", F.posexplode(_min_hashes(F.col("marks"), count)).alias("band", "low"))
        marked = possible.filter(F.size("words") >= width).select("doc_id", _shingles("words", str(width)).alias("all"))
        starts = F.expr(f"sequence(0, greatest(size(all) - 1, 0), {span})")
        windows = marked.select("doc_id", "all", F.explode_outer(starts).alias("start"))
        windows = windows.select("doc_id", "start", F.slice("all", F.col("start") + 1, 2 * span).alias("window"))
        low = windows.select("doc_id", "start", "window", F.posexplode_outer(_min_hashes(F.col("window"), count)).alias("band", "low"))
        hits = low.join(F.broadcast(wanted), ["band", "low"]).filter(F.forall("own", lambda apart: F.arrays_overlap("window", apart)))
        share = F.size(F.array_intersect("window", "marks")) / F.size("marks")
        hits = hits.select("doc_id", "license", "start", share.alias("containment")).filter(F.col("containment") >= CONTAINMENT)
        found = hits if found is None else found.union(hits)
    best = found.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("start").cast("long").alias("first_word"))
    return best.select("doc_id", "license", "containment", "first_word")
