"""The manifest against a plain recursive tree.  All texts are made up for the tests."""

import hashlib

import pytest

from docfold.llm.merkle import build_manifest, proof_digest

SCHEMA = "doc_id long, source string, text string, _mark string, place int"
COLUMNS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.fixture()
def stored_rows(spark, tmp_path):
    def write(rows, name="rows"):
        spark.createDataFrame([(*r, "own column", 7) for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")
    return write


def test_roots_match_a_plain_tree(stored_rows):
    # A group of 300, one of 17 (its last run has one node), single rows, an empty name and none.
    rows = [(k, "big", f"text {k}") for k in range(300)] + [(k, "é", "same text") for k in range(300, 317)]
    rows += [(400 + k, f"s{k}", None) for k in range(20)] + [(500, None, ""), (501, "", "long " * 50_000), (502, "-", "x")]
    manifest = build_manifest(stored_rows(rows), COLUMNS, "source")
    groups = {}
    for row in sorted(rows):
        if row[1] is not None:
            groups.setdefault(row[1], []).append(leaf(row))
    subroots = [leaf((500, None, ""))] + [plain_root(groups[name]) for name in sorted(groups, key=str.encode)]
    assert manifest.root == plain_root(subroots)
    got = manifest.rows().select("id", "leaf", "subroot", proof_digest("path").alias("proof")).collect()
    assert {r.id: r.leaf for r in got} == {r[0]: leaf(r) for r in rows} and len(got) == len(rows)
    assert {r.subroot for r in got} == set(subroots)


def test_changed_lost_and_added_rows(stored_rows):
    rows = [(k, "ab"[k % 2], f"text {k}") for k in range(40)]
    manifest = build_manifest(stored_rows(rows), COLUMNS, "source")
    copy = stored_rows([(k, s, "other" if k == 7 else t) for k, s, t in rows if k != 8] + [(99, "a", "new")], "copy")
    got = {r.id: r for r in manifest.check(copy).collect()}
    assert sorted(k for k, r in got.items() if not r.verified) == [7, 8] and len(got) == 40
    assert got[8].folded_root is None and got[7].folded_root not in (None, manifest.root)
    assert all(r.folded_root == manifest.root for r in got.values() if r.verified)


def test_null_and_repeated_ids_and_no_rows(stored_rows):
    rows = [(None, "a", "x"), (None, "a", "y"), (1, "a", "x"), (1, "a", "x"), (1, "b", "z")]
    docs = stored_rows(rows)
    checked = build_manifest(docs, COLUMNS, "source").check(docs).collect()
    assert len(checked) == 5 and all(r.verified for r in checked)
    nothing = build_manifest(docs.where("false"), COLUMNS, "source")
    assert nothing.root is None and nothing.check(docs).count() == 0
