"""Paged rounds, cascading refreshes, reconciliation and embedded films, on a small catalog made up for the tests."""

import json

from fixture_tables import FILMWORK, GENRE, GENRE_FILMWORK, PERSON, d, write_catalog

from docfold.plans import catalog, spec, sync, upkeep
from docfold.sources.store import KeyedTable


def rows(df):
    return sorted(map(str, df.collect()))


def test_round_stopped_after_a_page_lists_every_page_once(spark, tmp_dir):
    root = write_catalog(spark, f"{tmp_dir}/in")
    sizes = {"movies": 1, "genre": 2, "person": 3}
    sync.run_round(spark, root, f"{tmp_dir}/whole", sizes)
    whole = upkeep.page_history(spark, f"{tmp_dir}/whole").collect()
    assert [(r.pipeline, r.page, r.pending) for r in whole] == [
        ("movies", 1, 1), ("movies", 2, 1), ("movies", 3, 1), ("movies", 4, 1), ("genre", 1, 2), ("genre", 2, 1),
        ("person", 1, 3), ("person", 2, 1)]
    assert [r.cursor_id for r in whole[:4]] == ["f1", "f2", "f3", "f4"]
    # The first round sees only the two oldest films; the second goes on from its cursor.
    early = write_catalog(spark, f"{tmp_dir}/early", filmwork=FILMWORK[:2])
    sync.run_sync(spark, early, "movies", f"{tmp_dir}/parts", 1)
    sync.run_round(spark, root, f"{tmp_dir}/parts", sizes)
    assert upkeep.page_history(spark, f"{tmp_dir}/parts").collect() == whole


def test_rejected_films_take_their_place_on_a_page(spark, tmp_dir):
    root = write_catalog(spark, f"{tmp_dir}/in")
    got = upkeep.sync_page_documents(spark, root, 2)
    # f4 has no genre and is rejected; f5 has no timestamp and is not pending.
    assert sorted((r.page, r.id) for r in got.collect()) == [(1, "f1"), (1, "f2"), (2, "f3")]
    assert rows(got.drop("page")) == rows(sync.movies_incremental_sync(spark, root))
    plan = upkeep.load_pages(spark, root, f"{tmp_dir}/out", "movies", 1)
    assert sorted((r.page, r.id, r.page_cursor_id) for r in plan.collect()) == [(k, f"f{k}", f"f{k}") for k in (1, 2, 3, 4)]
    assert [r.id for r in KeyedTable(spark, f"{tmp_dir}/out/movies_rejects").read().collect()] == ["f4"]
    # Each page has a commit of its own; that of f4 holds no document, only the cursor.
    commits = KeyedTable(spark, f"{tmp_dir}/out/movies_pages", "page").commits()
    assert [(c.meta["cursor"]["id"], len(c.pages)) for c in commits] == [("f1", 1), ("f2", 2), ("f3", 3), ("f4", 3)]


def test_backlog_is_loaded_as_planned(spark, sf0001):
    assert rows(upkeep.load_backlog_pages(spark, sf0001)) == rows(sync.sync_page_plan(spark, sf0001))


def test_small_kinds_after_a_sync_equal_their_builds(spark, tmp_dir):
    root = write_catalog(spark, f"{tmp_dir}/in", genre=[*GENRE, ("g4", None, None, None, d("2021-01-04"))],
                         person=[*PERSON, ("p5", None, None, d("2021-01-05"))])
    assert rows(sync.genres_incremental_sync(spark, root)) == rows(catalog.genres_full_build(spark, root))
    assert rows(sync.persons_incremental_sync(spark, root)) == rows(catalog.persons_full_build(spark, root))
    assert [(r.id, r.errors) for r in catalog.genres_rejects(spark, root).collect()] == [("g4", ["missing:name"])]
    assert [(r.id, r.errors) for r in catalog.persons_rejects(spark, root).collect()] == [("p5", ["missing:fullname"])]


def test_genre_cards_hold_figures_of_distinct_films(spark, tmp_dir):
    root = write_catalog(spark, f"{tmp_dir}/in", genre_filmwork=[*GENRE_FILMWORK, GENRE_FILMWORK[0]])
    got = {r.id: (r.films, r.rated_films, r.mean_rating, r.latest_film_update) for r in spec.custom_document_spec(spark, root).collect()}
    assert got == {"g1": (2, 2, (8.6 + 7.0) / 2, d("2021-01-02")), "g2": (2, 1, 8.6, d("2021-01-02")), "g3": (0, 0, None, None)}


def test_legacy_genres_split_at_every_bar(spark, tmp_dir):
    root = write_catalog(spark, f"{tmp_dir}/in", genre=[("g1", "Action", None, None, None), ("g2", "Sci|Fi", None, None, None)])
    got = sorted(map(tuple, catalog.legacy_genre_split(spark, root).collect()))
    assert got == [("f1", 0, "Action"), ("f1", 1, "Sci"), ("f1", 2, "Fi"), ("f2", 0, "Sci"), ("f2", 1, "Fi"), ("f3", 0, "Action")]


def test_cascade_names_causes_and_a_rerun_writes_nothing(spark, tmp_dir):
    links = [("g1", "f1", d("2021-01-01")), ("g2", "f2", d("2021-03-01")), ("g1", "f5", None), ("g9", "f3", d("2022-01-01"))]
    people = [("p1", "f1", "actor", None), ("p4", "f1", "producer", None), ("p4", "f5", "writer", None)]
    root = write_catalog(spark, f"{tmp_dir}/in", genre_filmwork=links, person_filmwork=people,
                         sync_cursors=[("movies", d("2021-01-02"), "f2", None)])
    got = upkeep.run_cascade_sync(spark, root, f"{tmp_dir}/out")
    # f3 and f4 changed themselves but have no genre, so they are rejected.
    assert {r.id: r.causes for r in got.collect()} == {"f2": ["link"], "f5": ["person"]}
    table = KeyedTable(spark, f"{tmp_dir}/out/movies")
    assert len(table.commits()) == 1
    assert upkeep.run_cascade_sync(spark, root, f"{tmp_dir}/out").count() == 0
    assert len(table.commits()) == 1
    # A plain sync in between does not forget up to when children were seen.
    films = [(*FILMWORK[0][:5], d("2021-06-01")), *FILMWORK[1:]]
    newer = write_catalog(spark, f"{tmp_dir}/newer", filmwork=films, genre_filmwork=links, person_filmwork=people,
                          genre=[("g1", "Renamed", None, None, d("2022-02-01")), *GENRE[1:]])
    assert sync.run_sync(spark, newer, "movies", f"{tmp_dir}/out")["pending"] == 1
    assert {r.id: r.causes for r in upkeep.run_cascade_sync(spark, newer, f"{tmp_dir}/out").collect()} == {"f1": ["genre"], "f5": ["genre"]}


def test_reconciliation_ignores_order_and_names_changed_fields(spark, tmp_dir):
    root = write_catalog(spark, f"{tmp_dir}/in")
    source = catalog.movies_full_build(spark, root)
    held = []
    for r in source.collect():
        doc = r.asDict(recursive=True)
        if r.id == "f1":
            doc |= {"genre": doc["genre"][::-1], "actors": doc["actors"][::-1]}
        if r.id == "f2":
            doc |= {"title": doc["title"] + " ", "imdb_rating": 0.5, "actors": []}
        if r.id != "f3":
            held.append((r.id, json.dumps(doc)))
    held.append(("gone", json.dumps({"id": "gone"})))
    got = upkeep.disagreements(spark.createDataFrame(held, "id string, document string"), source, "movies")
    assert {r.id: (r.status, r.fields) for r in got.collect()} == {
        "f2": ("changed", ["imdb_rating", "title"]), "f3": ("missing", []), "gone": ("extra", [])}
