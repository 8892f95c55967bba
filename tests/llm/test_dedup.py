"""Line, exact and near deduplication against brute force.  All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from docfold.llm.cuckoo import CuckooFilter
from docfold.llm.exact_dedup import drop_copies, duplicate_documents, exact_groups
from docfold.llm.line_dedup import LineIndex, line_deduplicated_documents
from docfold.llm.rows import saved, tag_rows, without_rows
from docfold.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates

LONG = "a long sentence that goes on and on with many different words in it " * 300
ODD = [(1, "one two three"), (2, "onetwo  three "), (3, None), (4, ""), (5, " \n\t"), (6, LONG), (7, LONG), (8, "é one"),
       (9, "É one"), (None, "one two three"), (10, "twice"), (10, "twice")]


def test_exact_groups(stored_docs):
    rows = exact_groups(stored_docs(ODD).select("doc_id", "text")).collect()
    assert len(rows) == len(ODD)
    kept = sorted(r.doc_id for r in rows if r.kept)
    assert kept == [2, 5, 6, 8, 9, 10]  # the longest original, then the smallest id
    assert {r.keep_id for r in rows if r.doc_id in (1, 2, None)} == {2}
    assert {r.group_size for r in rows if r.doc_id in (3, 4, 5)} == {3}


def test_dropping_copies_keeps_columns(stored_docs):
    docs = stored_docs(ODD, schema="doc_id long, text string, note string")
    assert drop_copies(docs).columns == docs.columns and drop_copies(docs).count() == 6
    assert drop_copies(docs.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(stored_docs):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(["sun", "moon", "star", "sky", "sea", "rain"], 60)) for _ in range(30)]
    texts = base + [t + " sun" for t in base] + [t.upper() for t in base[:5]] + [None, "", "one", "one two"]
    docs = stored_docs(list(enumerate(texts)), schema="doc_id long, text string, note string")
    prints = np.array([fingerprint(t or "") for t in texts], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    want = np.arange(len(texts))
    while (low := np.where(near, want, len(texts)).min(1)).tolist() != want.tolist():
        want = low
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == dict(enumerate(want.tolist()))
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(want.tolist())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_cuckoo_filter_forgets_only_what_it_is_told():
    keys = np.random.default_rng(1).integers(0, 2**64, 20_000, dtype=np.uint64)
    made = CuckooFilter.of(keys)
    assert made.holds(keys).all()
    assert made.holds(np.arange(100_000, dtype=np.uint64) << np.uint64(20)).mean() < 0.01
    made.remove(keys[:5000])
    assert made.holds(keys[5000:]).all() and made.holds(keys[:5000]).mean() < 0.05


def test_lines_come_back_when_their_owner_leaves(spark, stored_docs):
    first = stored_docs([(2, "A shared line of text\nonly here in two"), (3, "a SHARED line of text \nshort"), (4, None)], "a")
    more = stored_docs([(1, "a shared line of text\r\nshort"), (5, "quite another line")], "b")
    everything = first.unionByName(more)

    def texts(index):
        return {r.doc_id: r.text for r in index.clean(everything).collect()}

    one = LineIndex().add(first)
    assert texts(one)[3] == "short"
    both = one.add(more)
    assert texts(both) == {1: "a shared line of text\r\nshort", 2: "only here in two", 3: "short", 4: "", 5: "quite another line"}
    gone = both.remove(spark.createDataFrame([(1,), (2,)], "id long"))
    assert texts(gone)[3] == "a SHARED line of text \nshort"
    assert LineIndex().add(first.where(F.lit(False))).clean(first.limit(0)).count() == 0


def test_dropped_rows_do_not_depend_on_how_a_scan_is_split(spark, stored_docs):
    docs = stored_docs([(k, f"text {k}") for k in range(3000)])
    dropped = saved(tag_rows(docs.select("doc_id")).where("doc_id % 3 = 0").select("_row"))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        left = without_rows(docs, dropped)
        assert left.columns == docs.columns  # among them one that is called _row
        assert sorted(r.doc_id for r in left.where("_row = 'own column'").collect()) == [k for k in range(3000) if k % 3]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_line_filters_grow_with_each_batch(stored_docs, monkeypatch):
    monkeypatch.setattr("docfold.llm.line_dedup.SHARD_LINES", 50)
    batches = [stored_docs([(k, f"the numbered line {k % 300}") for k in ids], f"batch{ids[0]}") for ids in (range(3), range(3, 303), range(303, 313))]
    index = LineIndex()
    for docs in batches:
        index = index.add(docs)
    assert [r["count"] for r in index.filters.groupBy("layer").count().orderBy("layer").collect()][:2] == [1, 8]
    dropped = {r.doc_id for docs in batches for r in index.clean(docs).where("n_dropped = 1").collect()}
    assert dropped == set(range(300, 313))


def test_lines_leave_the_filter_that_took_them_in(spark, stored_docs):
    first, more = stored_docs([(1, "the first line of all"), (2, "a line to be shared")], "first"), stored_docs([(3, "a line to be shared\nthe last line of all")], "more")
    index = LineIndex().add(first).add(more)

    def held(index):
        return {r.layer: int(np.count_nonzero(np.frombuffer(r.cells, np.uint16))) for r in index.filters.collect()}

    assert held(index) == {1: 2, 2: 1}
    index = index.remove(spark.createDataFrame([(3,)], "id long"))
    assert held(index) == {1: 2, 2: 0}
    index = index.remove(spark.createDataFrame([(2,)], "id long"))
    assert held(index) == {1: 1, 2: 0}
    again = index.add(more)
    assert sum(held(again).values()) == 3
    assert again.clean(more).first().n_dropped == 0


def odd_texts():
    """Documents of a few lines each, drawn from a small stock with odd white space, cases and lengths."""
    draw = random.Random(3)
    stock = ["A line that many share", " a LINE that many share\t", "ÉTÉ long enough", "été long enough", "ten chars!", "ninechars", "", "\r",
             "\x0bvertical tab first", "vertical tab first", "\u00a0no-break space", "no-break space", *(f"own line number {k}" for k in range(40))]
    texts = ["\n".join(draw.choices(stock, k=draw.randint(1, 5))) for _ in range(300)]
    return dict(enumerate([*texts, None, "", "\n", "A line that many share\n" * 3, *texts[:5]]))


def test_lines_match_brute_force(spark, tmp_dir):
    texts = odd_texts()
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")

    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if c.isascii() else c for c in line) if len(line) >= 10 else None

    owner = {}
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), k)
    want = {}
    for k, text in texts.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if key(x) is None or owner[key(x)] == k]
        want[k] = len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest()
    assert {r[0]: tuple(r)[1:4] for r in line_deduplicated_documents(spark, tmp_dir).collect()} == want
    assert LineIndex().remove(spark.range(1)) == LineIndex()


def test_equal_texts_match_brute_force(spark, tmp_dir):
    texts = odd_texts()
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    groups = {}
    for k, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(k)
    want = {}
    for bare, members in groups.items():
        keep = min(members, key=lambda k: (-len(texts[k] or ""), k))
        want |= {k: (keep, len(members), k == keep, hashlib.sha256(bare.encode()).hexdigest()) for k in members}
    assert {r[0]: tuple(r)[1:5] for r in duplicate_documents(spark, tmp_dir).collect()} == want
