"""Keyed tables: pages laid over buckets, merges, growth and commits."""

import random

import pytest

from docfold.sources import store
from docfold.sources.store import Commit, KeyedTable

SCHEMA = "id string, v int"


@pytest.fixture()
def small_buckets(monkeypatch):
    monkeypatch.setattr(store, "BUCKET_ROWS", 100)
    monkeypatch.setattr(store, "MERGED_ROWS", 50)


def test_upserts_equal_a_dictionary(spark, tmp_path, monkeypatch, small_buckets):
    monkeypatch.setattr(store, "JOINED_PAGES", 3)
    rng, table, want = random.Random(1), KeyedTable(spark, str(tmp_path / "t")), {}
    for turn in range(12):
        batch = {f"k{rng.randrange(400)}": turn * 1000 + k for k in range(rng.choice([0, 5, 30, 120]))}
        gone = {f"k{rng.randrange(400)}" for _ in range(rng.choice([0, 8]))}
        table.upsert(spark.createDataFrame(list(batch.items()), SCHEMA), remove=spark.createDataFrame([(k,) for k in gone], "id string"), schema=SCHEMA)
        want = {k: v for k, v in want.items() if k not in gone} | batch
        assert table.read(SCHEMA).count() == len(want) and dict(table.read(SCHEMA).collect()) == want
    some = spark.createDataFrame([("k1",), ("k2",), ("none",)], "id string")
    assert dict(table.read_keys(some, SCHEMA).collect()) == {k: want[k] for k in ("k1", "k2") if k in want}


def test_a_small_page_leaves_the_buckets_alone_and_buckets_follow_the_size(spark, tmp_path, small_buckets):
    table = KeyedTable(spark, str(tmp_path / "t"))
    for start in range(0, 2000, 500):
        table.upsert(spark.createDataFrame([(f"k{k}", k) for k in range(start, start + 500)], SCHEMA))
    before = table.latest_commit()
    assert len(before.buckets) > 8 and max(n for _, n in before.buckets.values()) < 300
    after = table.upsert(spark.createDataFrame([(f"k{k}", -k) for k in range(0, 2000, 50)], SCHEMA))
    assert after.buckets == before.buckets and [n for _, n, _ in after.pages] == [40]
    assert table.commits()[-1].buckets == {}  # listed by an earlier commit
    assert dict(table.read().collect()) == {f"k{k}": -k if k % 50 == 0 else k for k in range(2000)}


def test_a_full_build_is_split_when_it_is_first_merged(spark, tmp_path, small_buckets):
    table = KeyedTable(spark, str(tmp_path / "t"))
    table.commit(spark.range(1000).selectExpr("concat('k', id) as id", "cast(id as int) as v"))
    assert list(table.latest_commit().buckets) == ["1:0"]
    table.upsert(spark.createDataFrame([(f"k{k}", -1) for k in range(150)], SCHEMA))
    assert len(table.latest_commit().buckets) == 16 and table.read().where("v >= 0").count() == 850


def test_only_newer_rows_win(spark, tmp_path, small_buckets):
    table = KeyedTable(spark, str(tmp_path / "t"))
    for v in (5, 3, 9, 1):
        table.upsert(spark.createDataFrame([("a", v), (f"b{v}", v)], SCHEMA), newest=["v"])
    assert dict(table.read().collect()) == {"a": 9, "b5": 5, "b3": 3, "b9": 9, "b1": 1}
    table.upsert(spark.createDataFrame([(f"c{k}", k) for k in range(200)] + [("a", 7)], SCHEMA), newest=["v"])
    assert table.latest_commit().pages == [] and dict(table.read().collect())["a"] == 9


def test_keys_with_several_rows_and_null_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    table.upsert(spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], SCHEMA))
    table.upsert(spark.createDataFrame([("a", 5), (None, 6), (None, 7)], SCHEMA))
    assert sorted(r.v for r in table.read().collect()) == [4, 5, 6, 7]


def test_commits_are_whole_ordered_as_numbers_and_keep_metadata(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame([("a", 1)], SCHEMA)
    first = table.commit(rows, {"seen": "yesterday"})
    for version in (999_999, 1_000_000):
        table._write_log(Commit(version - 1, first.meta), first.buckets, [], None, {"n": version})
    assert table.latest_commit().version == 1_000_000
    (tmp_path / "t/_log/1000001.json.cut.tmp").write_text("")  # left by a commit that broke off
    assert table.commit(rows, {"n": 2}).version == 1_000_001
    assert table.latest_commit().meta == {"seen": "yesterday", "n": 2}
    assert not table.fs.create_exclusive(f"{table.root}/_log/1000001.json", "{}")


def test_many_parts_are_read_at_once_and_leave_short_commits(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    table.upsert(spark.createDataFrame([("k0", -1), ("old", -1)], SCHEMA))
    parts = spark.range(3000).selectExpr("concat('k', id % 2990) as id", "cast(id as int) as v", f"cast(id div 5 as int) as {store.PART}")
    table.upsert_parts(parts, store.PART, {k: {"n": k} for k in range(600)})
    commits = table.commits()
    assert [c.version for c in commits] == list(range(1, 602)) and [c.meta["n"] for c in commits[1:]] == list(range(600))
    assert max(len(c.pages) for c in commits) < 50 and len(table._versions()) == 7
    # Keys found in two parts have the rows of the later one.
    assert dict(table.read().collect()) == {"old": -1} | {f"k{k % 2990}": k for k in range(3000)}
    table.upsert(spark.createDataFrame([("k7", -7)], SCHEMA))
    assert dict(table.read(SCHEMA).where("v < 0").collect()) == {"old": -1, "k7": -7}


def test_the_last_part_merges_what_is_due(spark, tmp_path, small_buckets):
    table, want = KeyedTable(spark, str(tmp_path / "t")), {}
    for turn in range(2):
        parts = spark.range(200).selectExpr(f"concat('k', id + {100 * turn}) as id", f"{turn} as v", f"cast(id div 50 as int) as {store.PART}")
        table.upsert_parts(parts, store.PART, {k: {} for k in range(4)}, schema=SCHEMA)
        want |= {f"k{k + 100 * turn}": turn for k in range(200)}
        assert table.latest_commit().pages == [] and dict(table.read().collect()) == want
