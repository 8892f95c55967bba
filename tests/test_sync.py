"""Cursor semantics and the sync job: paging, ties, replay, recovery and no-change runs."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from docfold.operators.cursor import Cursor, after_cursor, rank_within, running_sum
from docfold.plans import catalog, sync
from docfold.sources.store import KeyedTable

from fixture_tables import FILMWORK, SYNC_CURSORS, write_catalog


@pytest.fixture()
def root(spark, tmp_path):
    return write_catalog(spark, str(tmp_path / "catalog"))


def test_backlog_and_pages(spark, root):
    pending = {r.pipeline: r.pending for r in sync.pending_counts(spark, root).collect()}
    assert pending == {"movies": 4, "genre": 3, "person": 4}
    plan = sync.sync_page_plan(spark, root).where("pipeline = 'movies'").orderBy("page", "updated_at", "id").collect()
    assert [r.id for r in plan] == ["f1", "f2", "f3", "f4"]
    assert all(r.page == 1 for r in plan)


def test_ties_at_a_page_boundary(spark):
    # f2 and f3 share one timestamp: a page of two ends on f2, and the next page must still take f3.
    df = spark.createDataFrame([("f1", dt.datetime(2021, 1, 1)), ("f2", dt.datetime(2021, 1, 2)),
                                ("f3", dt.datetime(2021, 1, 2)), ("f4", dt.datetime(2021, 1, 3))],
                               "id string, updated_at timestamp_ntz")
    first = df.where(after_cursor(Cursor.epoch())).orderBy("updated_at", "id").limit(2).collect()
    assert [r.id for r in first] == ["f1", "f2"]
    cur = Cursor(first[-1].updated_at, first[-1].id, "stored")
    second = df.where(after_cursor(cur)).orderBy("updated_at", "id").limit(2).collect()
    assert [r.id for r in second] == ["f3", "f4"]


def test_rank_and_running_sum_match_a_window(spark):
    rows = [("g%d" % (i % 3), i * 7 % 50, i) for i in range(200)] + [("g0", 5, 999), (None, 1, 1000)]
    df = spark.createDataFrame(rows, "g string, t int, k int")
    got = {(r.g, r.k): r.rank for r in rank_within(df.repartition(7), ["g"], ["t", "k"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]))
        want.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == want
    sums = running_sum(df.repartition(5), ["t", "k"], "t", "s", "j").collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[2]))
    acc, want_s = 0, {}
    for i, r in enumerate(ordered):
        acc += r[1]
        want_s[r[2]] = (acc, i + 1)
    assert {r.k: (r.s, r.j) for r in sums} == want_s


def test_sync_job(spark, root, tmp_path):
    store = str(tmp_path / "store")
    m = sync.run_sync(spark, root, "movies", store)
    assert (m["pending"], m["loaded"], m["rejected"]) == (4, 3, 1)
    assert (m["cursor_updated_at"], m["cursor_id"]) == (dt.datetime(2021, 1, 3), "f4")
    t = KeyedTable(spark, f"{store}/movies")
    assert sorted(r.id for r in t.read().collect()) == ["f1", "f2", "f3"]
    version = t.latest_commit().version
    again = sync.run_sync(spark, root, "movies", store)
    assert again["pending"] == 0 and t.latest_commit().version == version
    assert (again["cursor_updated_at"], again["cursor_id"]) == (dt.datetime(2021, 1, 3), "f4")


def test_paged_sync_equals_single(spark, root, tmp_path):
    sync.run_sync(spark, root, "movies", str(tmp_path / "a"))
    sync.run_sync(spark, root, "movies", str(tmp_path / "b"), page_size=2)
    a = KeyedTable(spark, str(tmp_path / "a/movies")).read()
    b = KeyedTable(spark, str(tmp_path / "b/movies")).read()
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert KeyedTable(spark, str(tmp_path / "b/movies")).latest_commit().meta["cursor"]["id"] == "f4"


def test_failure_before_commit_then_rerun(spark, root, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    real = KeyedTable._write_log

    def fail(self, *args, **kwargs):  # the data folder is written, the commit file never is
        raise RuntimeError("stopped before the commit")
    monkeypatch.setattr(KeyedTable, "_write_log", fail)
    with pytest.raises(RuntimeError):
        sync.run_sync(spark, root, "movies", store)
    monkeypatch.setattr(KeyedTable, "_write_log", real)
    assert KeyedTable(spark, f"{store}/movies").latest_commit() is None
    sync.run_sync(spark, root, "movies", store)
    sync.run_sync(spark, root, "movies", str(tmp_path / "clean"))
    a = KeyedTable(spark, f"{store}/movies").read()
    b = KeyedTable(spark, str(tmp_path / "clean/movies")).read()
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_root_update_is_upserted(spark, tmp_path):
    root = write_catalog(spark, str(tmp_path / "v1"))
    store = str(tmp_path / "store")
    sync.run_sync(spark, root, "movies", store)
    changed = [("f1", "Star Road Redux", r[2], r[3], r[4], dt.datetime(2021, 2, 1)) if r[0] == "f1" else r
               for r in FILMWORK]
    root2 = write_catalog(spark, str(tmp_path / "v2"), filmwork=changed)
    m = sync.run_sync(spark, root2, "movies", store)
    assert m["pending"] == 1
    docs = {r.id: r for r in KeyedTable(spark, f"{store}/movies").read().collect()}
    assert len(docs) == 3 and docs["f1"].title == "Star Road Redux"


def test_timestamp_only_cursor_and_round(spark, tmp_path):
    cursors = SYNC_CURSORS + [("person", dt.datetime(2021, 1, 2), None, None)]
    root = write_catalog(spark, str(tmp_path / "c"), sync_cursors=cursors)
    out = {r.pipeline: r for r in sync.run_round(spark, root, str(tmp_path / "s")).collect()}
    assert out["person"].pending == 2 and out["person"].cursor_id == "p4"
    assert out["genre"].pending == 3 and out["movies"].loaded + out["movies"].rejected == out["movies"].pending


def test_target_after_sync(spark, sf001):
    full = {r.id for r in catalog.movies_full_build(spark, sf001).collect()}
    target = sync.movies_target_after_sync(spark, sf001)
    ids = [r.id for r in target.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) <= full
    batch = {r.id for r in sync.movies_incremental_sync(spark, sf001).select("id").collect()}
    assert batch <= set(ids)


def test_cursor_filter_reaches_the_scan(spark, sf001):
    plan = sync.changed_roots_of(spark, sf001, "movies")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan
    _ = F


@pytest.mark.parametrize("page_size", [None, 2])
def test_every_reject_is_kept(spark, tmp_path, page_size):
    # Six films without genre share one timestamp, so pages end on equal times with equal counts.
    films = [(f"x{k}", "No genre", None, 1.0, None, dt.datetime(2021, 1, 1)) for k in range(6)]
    root = write_catalog(spark, str(tmp_path / "catalog"), filmwork=films)
    m = sync.run_sync(spark, root, "movies", str(tmp_path / "store"), page_size=page_size)
    rejects = KeyedTable(spark, str(tmp_path / "store/movies_rejects")).read()
    assert m["rejected"] == 6 and {r.id for r in rejects.collect()} == {f[0] for f in films}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_cursors_ignore_the_time_zone_of_the_process(spark, root, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        rows = sync.effective_cursors(spark, root).collect()
        assert {r.cursor_updated_at for r in rows} == {dt.datetime(1970, 1, 1)}
        films = spark.createDataFrame([("f1", "2021-01-01 00:00:00"), ("f2", "2021-01-01 01:00:00")], "id string, t string")
        films = films.select("id", F.col("t").cast("timestamp_ntz").alias("updated_at"))
        cursor = Cursor(dt.datetime(2021, 1, 1), "f1", "stored")
        assert [r.id for r in films.where(after_cursor(cursor)).collect()] == ["f2"]
    finally:
        monkeypatch.delenv("TZ")
        time.tzset()


def test_service_goes_on_after_a_failed_round(spark, root, tmp_path):
    rounds = list(sync.service_rounds(spark, ["/no/such/folder", root, root], str(tmp_path / "s"), {"movies": 3, "genre": 3, "person": 3}, 0.01))
    assert rounds[0] == [] and [(m["pipeline"], m["pages"], m["pending"]) for m in rounds[1]] == [
        ("movies", 2, 4), ("genre", 1, 3), ("person", 2, 4)]
    assert all(m["pages"] == 0 for m in rounds[2])


def test_documents_of_many_pages_are_built_together(spark, root, tmp_path, monkeypatch):
    built, real = [], sync.documents_for_roots
    monkeypatch.setattr(sync, "documents_for_roots", lambda *args: built.append(args[2]) or real(*args))
    assert sync.run_sync(spark, root, "movies", str(tmp_path / "a"), page_size=1)["pages"] == 4 and len(built) == 1
    monkeypatch.setattr(sync, "BUILT_ROOTS", 1)  # then the second run holds up to four
    assert sync.run_sync(spark, root, "movies", str(tmp_path / "b"), page_size=1)["pages"] == 4 and len(built) == 3
    a, b = (KeyedTable(spark, str(tmp_path / name / "movies")) for name in "ab")
    assert [c.meta for c in a.commits()] == [c.meta for c in b.commits()]
    assert sorted(map(str, a.read().collect())) == sorted(map(str, b.read().collect()))


def test_repeated_films_in_pages(spark, tmp_path):
    # f1 has two versions; the newer one is on a later page and holds in the end.
    films = [*FILMWORK, ("f1", "Newer", *FILMWORK[0][2:5], dt.datetime(2021, 2, 1))]
    root, store = write_catalog(spark, str(tmp_path / "in"), filmwork=films), str(tmp_path / "store")
    assert sync.run_sync(spark, root, "movies", store, page_size=2)["pages"] == 3
    held = KeyedTable(spark, f"{store}/movies").read().where("id = 'f1'").collect()
    assert [r.title for r in held] == ["Newer"]
