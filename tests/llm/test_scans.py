"""Benchmark passages, toxicity, licence notices and page text.  All texts are made up for the tests."""

from docfold.llm.decontamination import benchmark_hits, drop_contaminated
from docfold.llm.html_text import extract_text, visible_text
from docfold.llm.licenses import GNU_HEADER, licence_notices, usual_templates
from docfold.llm.toxicity import fit_lexicon, fold, toxicity_scores


def test_benchmark_hits_match_brute_force(spark, stored_docs):
    words = [f"w{k % 37}" for k in range(200)] + [f"r{k}" for k in range(40)]
    item = " ".join(words[190:215])
    items = [("7", item), ("11", "Short item"), ("12", "short, ITEM!"), (None, None), ("13", "")]
    texts = ["before " + item.upper() + " after", " ".join(words), "a short item and a short-item", None, "", "w1 w2 " * 5000,
             " ".join(item.split()[:9]), " ".join(item.split()[3:13])]
    docs = stored_docs(list(enumerate(texts)), schema="doc_id long, text string, note string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    clean = "".join(chr(c) if chr(c).isalnum() else " " for c in range(128))
    known = [(i, (t or "").lower().translate(clean).split()) for i, t in items]
    for r in benchmark_hits(docs, benchmark).collect():
        own = (texts[r.doc_id] or "").lower().translate(clean).split()
        hit, found = set(), set()
        for i, w in known:
            n = min(10, len(w))
            for a in range(len(w) - n + 1 if n else 0):
                for b in range(len(own) - n + 1):
                    if own[b:b + n] == w[a:a + n]:
                        hit.update(range(b, b + n))
                        found.add(i)
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(found)), r.doc_id
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_toxicity_learns_words_and_sees_through_disguise(spark, stored_docs):
    rows = [(k, f"a friendly gloomweed note about day {k}" if k % 4 == 0 else f"a friendly note about day {k}") for k in range(200)]
    docs = stored_docs(rows, schema="doc_id long, text string, note string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    lexicon = fit_lexicon(docs, labels)
    new = stored_docs([(1, "A friendly GL00MW33D note"), (2, "a friendly glооmwееd note"), (3, "a friendly note"), (4, None), (5, "")], "new")
    scores = {r.doc_id: r.score for r in toxicity_scores(new, lexicon).collect()}
    assert min(scores[1], scores[2]) > 0.5 and max(scores[3], scores[4], scores[5]) < 0.5
    assert fit_lexicon(docs, labels.limit(0)).weights == {}
    assert fold("L0SER, yоu!") == " loser you "
    assert fold("gra$$, ki11! on 11 may for $5, hell0!!") == " grass kill on 11 may for 5 hello "


def test_toxicity_learns_phrases_in_which_a_word_is_harmless(spark, stored_docs):
    # Made-up texts: "gloomweed" insults, but for the tea and the wild plant.
    kinds = ["gloomweed", "gloomweed tea", "wild gloomweed", "nothing"]
    rows = [(k, f"on day {k} they said {kinds[0 if k % 5 == 0 else 1 + min(k % 24, 2)]} again") for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k, _ in rows], "doc_id long, toxic int")
    lexicon = fit_lexicon(stored_docs(rows, schema="doc_id long, text string, note string"), labels)
    assert lexicon.weights[" gloomweed tea "] == lexicon.weights[" wild gloomweed "] == 0 < lexicon.weights[" gloomweed "]
    texts = ["they said “gloomweed”—again", "they said GL00MWEED again", "some gloomweed tea, please", "the wild gloomweed", "gloomweed tea, they said gloomweed", None,
             "gloomweed tea " * 20_000, ""]
    scores = {r.doc_id: r.score >= 0.5 for r in toxicity_scores(stored_docs(list(enumerate(texts)), "new"), lexicon).collect()}
    assert scores == {0: True, 1: True, 2: False, 3: False, 4: True, 5: False, 6: False, 7: False}


def test_toxicity_of_empty_tables_and_repeated_rows(spark, stored_docs):
    rows = [(k // 2, "gloomweed" if k // 2 % 2 else "meadow") for k in range(80)]  # made up; every row comes twice
    docs = stored_docs(rows)
    lexicon = fit_lexicon(docs, spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, toxic int"))
    assert toxicity_scores(docs, lexicon).count() == 80
    assert toxicity_scores(docs.limit(0), lexicon).count() == 0
    assert fit_lexicon(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")).weights == {}


def test_licence_notices(stored_docs):
    rows = [(1, "x\nReleased under the MIT license."), (2, "Licensed under the Apache License Version 2.0\nReleased under the MIT License"),
            (3, "we talked about the license for a while"), (4, None), (5, "word " * 50_000)]
    got = {r.doc_id: (r.n_notices, r.licences) for r in licence_notices(stored_docs(rows)).collect()}
    assert got == {1: (1, ["MIT"]), 2: (2, ["Apache-2.0", "MIT"]), 3: (0, []), 4: (0, []), 5: (0, [])}


def test_page_layout():
    page = ("<title>t</title><h1>Head</h1><p>One <b>bold</b>text<p>Two<br>lines<ul><li>a<li>b<ul><li>c</ul></ul><ol><li>x</ol>"
            "<table><tr><th>Name<th>N<tr><td>Al<td>12<tr><td>Barbara<td>3</table><div hidden>no</div><p style='display: none'>no"
            "<script>no</script><pre>  a\n   b</pre>&amp; end")
    assert visible_text(page) == ("Head\n\nOne boldtext\n\nTwo\nlines\n\n- a\n- b\n  - c\n\n1. x\n\n"
                                  "Name     N\nAl       12\nBarbara  3\n\n  a\n   b\n\n& end")
    assert visible_text("") == "" and visible_text("<div>" * 5000 + "deep") == "deep" and visible_text("<td>a</b><li>") == "a"


def test_content_ends_a_head_that_is_left_open():
    assert visible_text("<head><title>x</title><p>Hello") == "Hello"
    assert visible_text("<html><head>\n<meta charset=utf-8><title>x</title>\nHello <b>you</b>") == "Hello you"
    assert visible_text("<head><noscript><img alt=no></noscript><style>p {}</style><title>x</title></head><body>Hello") == "Hello"


def test_licence_texts_headers_and_wrapped_notices(stored_docs):
    full = {k: texts[-1] for k, texts in usual_templates().items() if len(texts[-1]) > 600}
    rows = [(1, "the tool is licensed under the MIT License. See LICENSE for details."), (2, "Released under\n  the MIT\nLicense"),
            (3, "This project is licensed under the Walnut License"), (4, "# " + GNU_HEADER.format("", 3).replace(" you ", "\n# you ")),
            (5, "Released under the MIT License. " * 3), *((10 + k, f"before\n{text}\nafter") for k, text in enumerate(full.values()))]
    got = {r.doc_id: (r.n_notices, r.licences) for r in licence_notices(stored_docs(rows)).collect()}
    assert got == {1: (1, ["MIT"]), 2: (1, ["MIT"]), 3: (0, []), 4: (1, ["GPL-3.0"]), 5: (3, ["MIT"]),
                   **{10 + k: (1, [name]) for k, name in enumerate(full)}}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0"} <= full.keys()


def test_form_text_drawn_text_and_wide_columns():
    assert visible_text("<p>Say:</p><textarea>two\n  lines</textarea>") == "Say:\n\ntwo\n  lines"
    drawing = "<svg><title>no</title><defs><text>no</text></defs><path d=''/><g><text x=1>One <tspan>axis</tspan></text><text>Two</text></g></svg>"
    assert visible_text(f"a{drawing}b<svg/>c") == "a\nOne axis\nTwo\nbc"
    wide = "w" * 60
    assert visible_text(f"<table><tr><td>{wide}<td>1<tr><td>a<td>2</table>") == f"{wide}  1\n{'a'.ljust(60)}  2"


def test_any_page_is_rendered_in_bounded_time_and_space(spark):
    assert visible_text("<table><tr><td>" * 5000 + "deep") == "deep"
    assert visible_text("<table><tr><td>x<td>" * 300 + "deep").split() == ["x"] * 300 + ["deep"]
    for odd in ("<![foo[x]]>", "<![if IE]>", "<![CDATA[x]]>", "<!x>", "<![", "</>"):
        assert visible_text(f"a{odd}b").replace(odd, "") == "ab"
    assert visible_text("<p>" + "<div>" * 100_000 + "deep" + "</b>" * 100_000) == "deep"
    assert len(visible_text("<ul><li>" * 20_000 + "deep")) < 100
    page = "<table><tr><td>" + "word " * 8000 + "<td>1" + "<tr><td>a<td>2" * 2000 + "</table>"
    text = visible_text(page)
    assert text.count("word") == 8000 and len(text) < 10 * len(page) and {line.index("2") for line in text.split("\n")[-5:]} == {82}
    pages = spark.createDataFrame([(1, None, "x"), (2, "<p>a", "y")], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, ""), (2, "a")]
    assert extract_text(pages.where("false")).count() == 0


def test_columns_stay_in_line_and_only_shown_parts_count():
    assert visible_text("<table><tr><td colspan=2>both<td>c<tr><td>a<td>b<td>d</table>") == "both  c\na  b  d"
    assert visible_text("<details><summary>More</summary>secret</details><details open><summary>Now</summary>shown</details>") == "More\nNow\nshown"
    assert visible_text("<input type=submit value=Send><input value=typed>") == "Send"


def test_everyday_notices_are_known(stored_docs):
    notices = {
        "MIT": ["SPDX-License-Identifier: MIT", "Distributed under the MIT License.", "MIT License", "MIT licensed? It is under MIT.",
                "The code is available under the MIT licence", "// Use is subject to the MIT license (see LICENSE)"],
        "Apache-2.0": ["Licensed under the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0", "Apache License, Version 2.0",
                       "This code is released under Apache 2.0", "Apache 2.0 license", "The Apache Software License, 2.0"],
        "BSD": ["This file is licensed under the BSD license", "a BSD-style license"],
        "BSD-2-Clause": ["SPDX-License-Identifier: BSD-2-Clause", "the Simplified BSD License", "2-Clause BSD License"],
        "BSD-3-Clause": ["SPDX-License-Identifier: BSD-3-Clause", "the New BSD License", "BSD 3-Clause License"],
        "GPL": ["Released under the GPL."],
        "GPL-2.0": ["# SPDX-License-Identifier: GPL-2.0-only", "GNU General Public License v2.0", "is under the GPLv2", "GNU GPL v2",
                    "This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public "
                    "License version 2 as\n * published by the Free Software Foundation."],
        "GPL-3.0": ["SPDX-License-Identifier: GPL-3.0-or-later", "GNU General Public License v3.0", "GPLv3 license", "GNU GPL v3"],
        "LGPL-2.1": ["SPDX-License-Identifier: LGPL-2.1-or-later", "GNU Lesser General Public License v2.1"],
        "LGPL-3.0": ["SPDX-License-Identifier: LGPL-3.0-only", "GNU Lesser General Public License, version 3"],
        "AGPL-3.0": ["SPDX-License-Identifier: AGPL-3.0-only", "GNU Affero General Public License v3.0", "GNU Affero General Public License, version 3"],
        "MPL-2.0": ["SPDX-License-Identifier: MPL-2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
        "CC-BY-4.0": ["SPDX-License-Identifier: CC-BY-4.0", "Text: CC BY 4.0"], "CC-BY-SA-4.0": ["Photo: CC BY-SA 4.0"],
        "CC-BY-NC-4.0": ["SPDX-License-Identifier: CC-BY-NC-4.0"], "CC0-1.0": ["SPDX-License-Identifier: CC0-1.0"],
        "ISC": ["ISC License", "SPDX-License-Identifier: ISC"], "EPL-2.0": ["Eclipse Public License v2.0"],
        "Unlicense": ["This is free and unencumbered software released into the public domain."]}
    known = [(name, text) for name, texts in notices.items() for text in texts]
    others = ["a driving license", "the license of MIT students", "Released under the Walnut License", "SPDX-License-Identifier: Walnut-1.0",
              "Version 2.0 of the program", "the general public", "license fees of 2.0 million", "under my thumb", ""]
    docs = stored_docs([(k, text) for k, (_, text) in enumerate(known)] + [(1000 + k, text) for k, text in enumerate(others)])
    got = {r.doc_id: r.licences for r in licence_notices(docs).collect()}
    assert len(known) >= 40
    assert {text: got[k] for k, (_, text) in enumerate(known)} == {text: [name] for name, text in known}
    assert {text: got[1000 + k] for k, text in enumerate(others)} == dict.fromkeys(others, [])
