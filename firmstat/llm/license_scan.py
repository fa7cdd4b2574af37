"""License texts and notices found in documents, by the Dice coefficient of word bigrams.

A document is compared piece by piece: each line, each paragraph of several
lines, and the whole text if it has several paragraphs.  Pieces and templates
are normalised (lower case, signs to blanks) and cut into words.  With sizes a
and b, two sets of bigrams can reach a Dice coefficient t only if
b lies between ``a*t/(2-t)`` and ``a*(2-t)/t``; a table of the sizes each
template allows joins a piece only to templates it could match.  Before that,
texts are dropped that hold none of a few words of which every match must hold
one: a match misses only so many of its template's bigrams, and these words
stand in more than that.

A statement inside a longer line, or one whose paragraphs are part of a longer
document, is no piece of its own.  So each template is also laid over the
document's words wherever one of its own needed words stands, at the place
that the word has in the template, and compared with the words it covers.  The
best such passage is reported, in normalised words, for templates that no
piece of the document matches.

A null text has no pieces; texts of any length are scanned whole; a piece that
occurs several times in a document is reported once, and so is each of
several templates that it matches; rows that repeat an id count as one
document.  Other columns are ignored.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmstat.session import stored

SIMILARITY = 0.8

BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
    "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
    "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Notices and short licences in their published wording, each under its SPDX identifier.
TEMPLATES = [
    ("MIT", "notice", "Released under the MIT License."),
    ("MIT", "notice", "Licensed under the MIT License."),
    ("MIT", "notice", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "notice", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "notice", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "notice", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "notice", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "notice", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "notice", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "Apache-2.0",
        "header",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    (
        "GPL-3.0-or-later",
        "header",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more "
        "details. You should have received a copy of the GNU General Public License along with this program. If not, see "
        "<https://www.gnu.org/licenses/>.",
    ),
    (
        "MPL-2.0",
        "header",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "MIT",
        "text",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS "
        'PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
        "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "text",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "
        '"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF '
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
        "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
        "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    (
        "BSD-2-Clause",
        "text",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. " + BSD_DISCLAIMER,
    ),
    (
        "BSD-3-Clause",
        "text",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission. " + BSD_DISCLAIMER,
    ),
    (
        "Unlicense",
        "text",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors "
        "of this software dedicate any and all copyright interest in the software to the public domain. We make this dedication "
        "for the benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be "
        "an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law. "
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE "
        "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "AGPL-3.0-or-later",
        "header",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for "
        "more details. You should have received a copy of the GNU Affero General Public License along with this program. If not, "
        "see <https://www.gnu.org/licenses/>.",
    ),
    (
        "LGPL-2.1-or-later",
        "header",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later "
        "version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for "
        "more details.",
    ),
]


def _words(text: Column) -> Column:
    """Normalised words: runs of letters and digits in lower case."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b)))


def _needed_words(templates: list[list[str]], similarity: float) -> list[str]:
    """Words such that every piece similar enough to a template holds at least one of them.

    A template is settled once the chosen words stand in more of its bigrams
    than a match may miss.  Long words go first, being rare elsewhere, and among
    them those that settle most.
    """
    open_grams = []
    for grams in filter(None, templates):
        least = ceil(len(grams) * similarity / (2 - similarity))
        may_miss = len(grams) - ceil(similarity * (least + len(grams)) / 2)
        open_grams.append((set(grams), len(grams) - may_miss))
    chosen = []
    while open_grams:
        gains: Counter[str] = Counter()
        for grams, _ in open_grams:
            for gram in grams:
                gains.update(set(gram.split(" ")))
        word = max(gains, key=lambda w: (min(len(w), 6), gains[w], w))
        chosen.append(word)
        rest = [({gram for gram in grams if word not in gram}, enough) for grams, enough in open_grams]
        open_grams = [(grams, enough) for grams, enough in rest if len(grams) >= enough]
    return chosen


def template_table(spark: SparkSession, templates: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Templates with their words and bigrams: template, license, kind, template_words and template_grams."""
    rows = [(i, *t) for i, t in enumerate(TEMPLATES if templates is None else templates)]
    table = spark.createDataFrame(rows, "template int, license string, kind string, text string")
    words = table.select("template", "license", "kind", _words(F.col("text")).alias("template_words"))
    return words.withColumn("template_grams", _bigrams(F.col("template_words")))


def _passages(texts: DataFrame, templates: DataFrame, anchors: list[tuple[int, str, int]]) -> DataFrame:
    """The words that each template covers where one of its anchors stands: id, template, dice and piece."""
    spark = texts.sparkSession
    places = spark.createDataFrame(anchors, "template int, word string, place int")
    known = F.array(*[F.lit(word) for word in sorted({word for _, word, _ in anchors})])
    numbered = F.transform("words", lambda word, i: F.when(F.array_contains(known, word), F.struct(word.alias("word"), i.alias("at"))))
    hits = texts.select("id", "words", F.explode(F.filter(numbered, lambda hit: hit.isNotNull())).alias("hit")).select("id", "words", "hit.*")
    laid = hits.join(F.broadcast(places), "word").join(F.broadcast(templates), "template")
    start = F.col("at") - F.col("place")
    covered = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("template_words") + F.least(start, F.lit(0)))
    laid = laid.select("id", "template", "template_grams", covered.alias("covered")).withColumn("grams", _bigrams(F.col("covered")))
    return laid.select("id", "template", _dice().alias("dice"), F.array_join("covered", " ").alias("piece"))


def _dice() -> Column:
    return 2 * F.size(F.array_intersect("grams", "template_grams")) / (F.size("grams") + F.size("template_grams"))


def scan_licenses(docs: DataFrame, templates: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Statements in documents that match a template: id, license, kind, dice and piece.

    ``templates`` comes from :func:`template_table`.
    """
    low, high = similarity / (2 - similarity), (2 - similarity) / similarity
    rows = templates.collect()
    sizes = [(row["template"], size) for row in rows for size in range(ceil(len(row["template_grams"]) * low), int(len(row["template_grams"]) * high) + 1)]
    sized = docs.sparkSession.createDataFrame(sizes, "template int, size int")
    needed = _needed_words([row["template_grams"] for row in rows], similarity)
    anchors = [
        (row["template"], word, place)
        for row in rows
        for own in [set(_needed_words([row["template_grams"]], similarity))]
        for place, word in enumerate(row["template_words"])
        if word in own
    ]

    def may_match(piece: Column) -> Column:
        # The array holds the lower-cased text, so that it is made once for all words.
        holds_one = lambda lowered: reduce(or_, (F.contains(lowered, F.lit(word)) for word in needed), F.lit(False))
        return F.exists(F.array(F.lower(piece)), holds_one)

    def pieces(body: Column) -> Column:
        paragraphs = F.split(body, r"\n\s*\n")
        return F.concat(
            F.split(body, r"\n"),
            F.filter(paragraphs, lambda p: F.contains(F.trim(p), F.lit("\n"))),
            F.when(F.size(paragraphs) > 1, F.array(body)).otherwise(F.array().cast("array<string>")),
        )

    body = F.col(f"`{text}`")
    # Few documents are left here; stored, they are searched for the words only once.
    likely = stored(docs.where(may_match(body)).select(F.col(f"`{id_column}`").alias("id"), body.alias("text")), "likely")
    body = F.col("text")
    found = likely.select("id", F.explode(F.array_distinct(pieces(body))).alias("piece"))
    found = found.where(may_match(F.col("piece"))).select("id", "piece", _bigrams(_words(F.col("piece"))).alias("grams"))
    candidates = found.withColumn("size", F.size("grams")).join(F.broadcast(sized), "size").join(F.broadcast(templates), "template")
    whole = candidates.select("id", "template", _dice().alias("dice"), "piece", F.lit(True).alias("whole"))
    laid = _passages(likely.select("id", _words(body).alias("words")), templates, anchors)
    matches = whole.unionAll(laid.withColumn("whole", F.lit(False))).where(F.col("dice") >= similarity)
    # A document's own pieces first; a passage only where none of them matches the template.
    match = F.struct("dice", "piece")
    best = matches.groupBy("id", "template").agg(F.collect_set(F.when(F.col("whole"), match)).alias("pieces"), F.max(match).alias("passage"))
    kept = best.select("id", "template", F.explode(F.when(F.size("pieces") > 0, F.col("pieces")).otherwise(F.array("passage"))).alias("match"))
    return kept.join(F.broadcast(templates), "template").select("id", "license", "kind", "match.dice", "match.piece")


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's license statements, each with the licence it matches best."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = scan_licenses(docs, template_table(spark))
    best = found.groupBy("id", "piece").agg(F.max(F.struct("dice", "license", "kind")).alias("best"))
    return best.select(F.col("id").alias("doc_id"), "best.license", "best.kind", "best.dice", "piece")
