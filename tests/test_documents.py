"""The three document builders on a catalog holding one example of each edge case."""

import pytest

from docfold.plans import catalog

from fixture_tables import write_catalog


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_catalog(spark, str(tmp_path_factory.mktemp("catalog")))


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_movie_documents(spark, root):
    m = by_id(catalog.movies_full_build(spark, root))
    assert set(m) == {"f1", "f2", "f3"}
    f1 = m["f1"]
    assert f1.imdb_rating == 8.6
    assert f1.genre == ["Action", "Sci-Fi"]
    assert f1.director == "Ann Lee|Cy Dunn"
    assert [a.id for a in f1.actors] == ["p1", "p1", "p2"]
    assert f1.actors_names == ["Ann Lee", "Ann Lee", "Bo Ray, Jr."]
    assert f1.writers is None and f1.writers_names is None
    assert m["f2"].imdb_rating == 0.0 and m["f2"].genre == ["Sci-Fi"] and m["f2"].director is None
    assert [w.id for w in m["f2"].writers] == ["p3"] and m["f2"].actors is None
    assert m["f3"].genre == ["Action"] and m["f3"].actors is None and m["f3"].writers is None


def test_movie_rejects(spark, root):
    r = by_id(catalog.movies_rejects(spark, root))
    assert set(r) == {"f4", "f5"}
    assert r["f4"].errors == ["missing:genre"] and r["f4"].pipeline == "movies"
    import json
    assert json.loads(r["f4"].document)["title"] == "Orphan"


def test_genre_documents(spark, root):
    g = by_id(catalog.genres_full_build(spark, root))
    assert [f.id for f in g["g1"].film_ids] == ["f1", "f3"]
    assert [(f.id, f.imdb_rating) for f in g["g2"].film_ids] == [("f1", 8.6), ("f2", None)]
    assert g["g3"].film_ids is None


def test_person_documents(spark, root):
    p = by_id(catalog.persons_full_build(spark, root))
    assert [(f.id, f.role) for f in p["p1"].film_ids] == [("f1", "actor"), ("f1", "director")]
    assert [(f.id, f.role) for f in p["p2"].film_ids] == [("f1", "actor")]
    assert [(f.id, f.role, f.imdb_rating) for f in p["p3"].film_ids] == [
        ("f1", "director", 8.6), ("f2", "writer", None), ("f3", "producer", 7.0)]
    assert p["p4"].film_ids is None and p["p2"].fullname == "Bo Ray, Jr."


def test_legacy_packing_truncates_at_comma(spark, root):
    rows = catalog.legacy_credit_unpack(spark, root).where("id = 'f1' and path = 'actors'").collect()
    names = {r.ordinal: (r.person_id, r.name) for r in rows}
    assert names == {0: ("p1", "Ann Lee"), 1: ("p1", "Ann Lee"), 2: ("p2", "Bo Ray")}


def test_orphans_and_links(spark, root):
    orphans = {(r.kind, r.id) for r in catalog.orphan_roots(spark, root).collect()}
    assert orphans == {("movie", "f4"), ("movie", "f5"), ("genre", "g3"), ("person", "p4")}
    dangling = {(r.entity_id, r.filmwork_id, r.missing) for r in catalog.dangling_links(spark, root).collect()}
    assert dangling == {("g9", "f3", "entity")}
    dup = [(r.entity_id, r.role, r.rows) for r in catalog.duplicate_links(spark, root).collect()]
    assert dup == [("p1", "actor", 2)]
