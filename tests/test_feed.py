"""Loading pushed JSON documents: conversion, strict keys, quarantine and newest-wins upsert.

Every message body here is made up for the test, including the broken ones.
"""

import datetime as dt
import json

import pytest

from docfold.plans import feed

T0 = dt.datetime(2024, 1, 1)


def msg(i, index, doc_id, body, minutes=0):
    return (i, index, doc_id, body if isinstance(body, str) else json.dumps(body), T0 + dt.timedelta(minutes=minutes))


MOVIE_OK = {"id": "m1", "imdb_rating": 7.5, "genre": ["Drama"], "title": "T", "description": None, "director": None,
            "actors_names": ["A"], "writers_names": None, "actors": [{"id": "p1", "name": "A"}], "writers": None}

ROWS = [
    msg(1, "movies", "m1", MOVIE_OK),
    msg(2, "movies", "m1", {**MOVIE_OK, "imdb_rating": "8.5", "title": "T2"}, minutes=5),   # newer, rating as text
    msg(3, "movies", "m1", {**MOVIE_OK, "imdb_rating": "n/a"}, minutes=9),                   # newer but invalid
    msg(4, "movies", "m2", {**MOVIE_OK, "id": "m2", "budget": 10,
                            "actors": [{"id": "p1", "name": "A", "age": 3}]}),
    msg(5, "movies", "m3", {**MOVIE_OK, "id": "m3", "genre": "Drama|Comedy"}),
    msg(6, "movies", "m4", '{"id": "m4", "title": '),                                       # cut off
    msg(7, "movie", "m5", {**MOVIE_OK, "id": "m5"}),                                         # unknown index
    msg(8, "genre", "g1", {"id": "g1", "name": "Drama", "description": None,
                           "film_ids": [{"id": "m1", "title": "T", "imdb_rating": None}]}),
    msg(9, "person", None, {"id": "p1", "fullname": "A", "film_ids": None}),                 # no doc id
    msg(10, "person", "p2", {"id": "p2", "fullname": "B",
                             "film_ids": [{"id": "m1", "title": "T", "imdb_rating": 7, "role": None}]}),
    msg(1, "movies", "m1", MOVIE_OK),                                                         # a replayed copy
]


@pytest.fixture(scope="module")
def parsed(spark):
    from docfold import schemas
    return feed.parsed_feed(spark.createDataFrame(ROWS, schemas.DOCUMENT_FEED))


def test_conform(spark, parsed):
    rows = {r.feed_id: r for r in feed.conformed(parsed, "movies").collect()}
    assert set(rows) == {1, 2, 3, 4, 5}
    assert rows[2].imdb_rating == 8.5 and rows[2].cast_errors == []
    assert rows[3].imdb_rating is None and rows[3].cast_errors == ["bad_type:imdb_rating"]
    assert rows[4].actors[0].asDict() == {"id": "p1", "name": "A"}
    assert rows[5].genre is None and rows[5].cast_errors == ["bad_type:genre"]


def test_strict(spark, parsed):
    from pyspark.sql import functions as F
    viol = parsed.where(F.col("is_object") & (F.col("index_name") == "movies")).select(
        "feed_id", feed.undeclared_fields(feed.schemas.MOVIE).alias("f")).collect()
    assert {r.feed_id: r.f for r in viol if r.f} == {4: ["actors.age", "budget"]}


def test_rejects_and_load(spark, parsed):
    checked = feed.checked_feed(parsed)
    errors = {r.feed_id: r.errors for r in checked.collect() if r.errors}
    assert errors == {
        3: ["bad_type:imdb_rating", "missing:imdb_rating"],
        4: ["unknown_field:actors.age", "unknown_field:budget"],
        5: ["bad_type:genre", "missing:genre"],
        6: ["bad_json"],
        7: ["unknown_index"],
        9: ["id_mismatch"],
        10: ["missing:film_ids.role"],
    }
    loaded = {(r.index_name, r.id): r for r in feed.newest_valid(checked).collect()}
    assert set(loaded) == {("movies", "m1"), ("genre", "g1")}
    m1 = loaded[("movies", "m1")]
    assert m1.feed_id == 2 and json.loads(m1.document)["title"] == "T2"
    assert json.loads(loaded[("genre", "g1")].document)["film_ids"][0]["imdb_rating"] is None


def test_feed_queries_on_tables(spark, sf001):
    rej = {r.feed_id for r in feed.feed_rejects(spark, sf001).collect()}
    loaded = feed.feed_documents_load(spark, sf001)
    assert not rej & {r.feed_id for r in loaded.collect()}
    ids = [(r.index_name, r.id) for r in loaded.collect()]
    assert len(ids) == len(set(ids))
