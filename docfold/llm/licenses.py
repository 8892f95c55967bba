"""Find licence notices and licence texts in documents by the Dice coefficient over word bigrams.

Texts and templates are reduced to lower-case words.  Every run of as many
words as a template has is compared with it, wherever lines break.  Most
documents are left out beforehand, since they hold too few of a template's
bigrams for any run to match.  In the others, each bigram counts for a range
of runs, so running sums over these ranges give the coefficient of every run.
"""

from __future__ import annotations

from collections import Counter
from math import ceil
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.llm.rows import read_documents, row_list, stored, tag_rows, text_or_empty

LEAST_DICE = 0.8
TEXTS = Path(__file__).parent / "licence_texts"  # full texts, named by SPDX identifier
GNU_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public "
             "License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
GNU_HEADER = GNU_GRANT + (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                          "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License "
                          "for more details.")
GPL2_ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
             "version 2 as published by the Free Software Foundation.")
# Usual wordings of licence notices and file headers, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "This project is licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                   "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
                   "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."],
    "AGPL-3.0": [GNU_HEADER.format("Affero ", 3), GNU_GRANT.format("Affero ", 3)],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License",
                  "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                     "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "Licensed under the GNU General Public License, version 2", GNU_HEADER.format("", 2), GNU_GRANT.format("", 2), GPL2_ONLY],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "Licensed under the GNU General Public License, version 3", GNU_HEADER.format("", 3), GNU_GRANT.format("", 3)],
    "LGPL-2.1": [GNU_HEADER.format("Lesser ", "2.1"), GNU_GRANT.format("Lesser ", "2.1")],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3",
                 "Licensed under the GNU Lesser General Public License, version 3", GNU_HEADER.format("Lesser ", 3), GNU_GRANT.format("Lesser ", 3)],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}
# Names by which notices call a licence, by SPDX identifier; "BSD" and "GPL" stand where a notice leaves the version open.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "AGPLv3 license",
                 "under the AGPLv3"],
    "Apache-2.0": ["Apache License 2.0", "Apache License Version 2.0", "Apache 2.0 license", "Apache Software License 2.0", "Apache 2 license",
                   "under Apache 2.0"],
    "BSD": ["BSD license", "BSD-style license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License version 2.0"],
    "GPL": ["under the GPL", "GPL license"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2 license", "under the GPLv2"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3 license", "under the GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "LGPL 2.1", "under the LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0", "under the LGPLv3"],
    "MIT": ["MIT License", "MIT Licence", "under MIT"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License version 2.0", "Mozilla Public License v. 2.0", "MPL 2.0"],
    "Unlicense": ["released into the public domain under the Unlicense", "This is free and unencumbered software released into the public domain"],
    "Zlib": ["zlib License"],
}


def usual_templates() -> dict[str, list[str]]:
    """Tags and names of licences, the wordings of ``TEMPLATES`` and the full licence texts."""
    texts = {p.stem: [p.read_text(encoding="utf-8")] for p in sorted(TEXTS.glob("*.txt"))}
    tagged = NAMES.keys() - {"BSD", "GPL"}
    return {k: [f"SPDX-License-Identifier: {k}"] * (k in tagged) + NAMES.get(k, []) + TEMPLATES.get(k, []) + texts.get(k, [])
            for k in sorted(NAMES.keys() | TEMPLATES.keys() | texts.keys())}


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: str) -> Column:
    """Pairs of neighbouring words, in order."""
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.slice(F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b)), 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _is_one_of(name: str, pairs: list[str]) -> str:
    """SQL that looks ``name`` up in a fixed set; words hold no quotes or backslashes."""
    return f"{name} in ({', '.join(f'{chr(39)}{p}{chr(39)}' for p in pairs)})"


def licence_notices(docs: DataFrame, templates: dict[str, list[str]] | None = None, least: float = LEAST_DICE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the licence notices in its text.

    Columns: ``_row`` (see ``tag_rows``), ``doc_id``, ``n_notices`` (separate
    passages that match), ``licences`` (their sorted identifiers, each once)
    and ``best_dice`` (null without a match).  Of matches that overlap, the one
    that shares the most bigrams, weighted by its coefficient, stands, then
    the first identifier.  Null and empty texts have no notices.  Without
    ``templates``, those of ``usual_templates`` are used.
    """
    spark = docs.sparkSession
    given = [(k, t) for k, texts in (templates or usual_templates()).items() for t in texts]
    listed = spark.createDataFrame(given, "licence string, wording string").select("licence", _words(F.col("wording")).alias("words"))
    listed = [(r[0], Counter(r[1])) for r in listed.select("licence", _pairs("words")).collect()]
    known = sorted({p for _, pairs in listed for p in pairs})
    texts = tag_rows(docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))).select(
        "_row", "doc_id", _words(F.col("text")).alias("words"))
    shared = texts.select("_row", "doc_id", _pairs("words").alias("pairs")).select(
        "_row", "doc_id", F.expr(f"array_distinct(filter(pairs, p -> {_is_one_of('p', known)}))").alias("shared"))
    shared = stored(shared, "shared-bigrams")
    # A run that matches lacks few of a template's bigrams, so its document has at least the others.
    enough = [F.when(F.expr(f"size(filter(shared, p -> {_is_one_of('p', sorted(pairs))}))")
                     >= len(pairs) - pairs.total() + ceil(least * pairs.total() - 1e-9), F.lit(k)) for k, (_, pairs) in enumerate(listed)]
    suspects = stored(shared.where(F.size("shared") > 0).select("_row", F.explode(F.array_compact(F.array(*enough))).alias("k")), "suspects")
    wanted = F.broadcast(spark.createDataFrame(
        [(k, name, pairs.total(), p, n) for k, (name, pairs) in enumerate(listed) for p, n in pairs.items()],
        "k int, licence string, size int, pair string, uses int"))
    places = texts.join(row_list(suspects.select("_row").distinct()), "_row", "left_semi").select(
        "_row", F.posexplode(_pairs("words")).alias("at", "pair"))
    matches = _matches(places.join(wanted, "pair").join(suspects, ["_row", "k"], "left_semi"), least)
    found = matches.groupBy("_row").agg(_separate(F.array_sort(F.collect_list("match"))).alias("m"))
    return shared.select("_row", "doc_id").join(found, "_row", "left").select(
        "_row", "doc_id", F.coalesce(F.size("m"), F.lit(0)).cast("long").alias("n_notices"),
        F.coalesce(F.array_sort(F.array_distinct("m.licence")), F.array().cast("array<string>")).alias("licences"),
        F.array_max("m.dice").alias("best_dice"))


def _matches(places: DataFrame, least: float) -> DataFrame:
    """The best runs for each template, from the places of its bigrams in texts."""
    template = ["_row", "k", "licence", "size"]
    # A bigram counts as often as the template has it: for runs that begin after its place so many uses ago.
    uses = places.groupBy(*template, "pair", "uses").agg(F.array_sort(F.collect_list("at")).alias("all")).select(
        *template, "uses", "all", F.posexplode("all").alias("n", "at"))
    earlier = F.when(F.col("n") >= F.col("uses"), F.get("all", F.col("n") - F.col("uses")) + 1)
    first = F.greatest(earlier, F.col("at") - F.col("size") + 1, F.lit(0))
    steps = uses.select(*template, F.explode(F.array(F.struct(first.alias("start"), F.lit(1).alias("step")),
                                                     F.struct((F.col("at") + 1).alias("start"), F.lit(-1).alias("step")))).alias("x"))
    upto = Window.partitionBy(*template).orderBy("x.start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    runs = steps.select(*template, F.col("x.start").alias("start"), F.sum("x.step").over(upto).alias("n"))
    dice = F.col("n") / F.col("size")
    # Separate runs begin at least a template's length apart, so one in each such stretch is enough.
    return runs.where(dice >= least).groupBy(*template, F.floor(F.col("start") / F.col("size"))).agg(
        F.min(F.struct((-F.col("n") * dice).alias("weight"), "licence", "start", (F.col("start") + F.col("size")).alias("end"),
                       dice.alias("dice"))).alias("match"))


def _separate(matches: Column) -> Column:
    """Of sorted matches, those that overlap none before them that stands."""
    def add(kept, x):
        return F.when(F.exists(kept, lambda y: (x["start"] <= y["end"]) & (y["start"] <= x["end"])), kept).otherwise(
            F.concat(kept, F.array(x)))
    return F.aggregate(matches, F.slice(matches, 1, 0), add)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licences that it names or holds."""
    return licence_notices(read_documents(spark, root)).drop("_row")
