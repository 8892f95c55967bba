"""Small operators on rows built here: lists, pairs, cursors, paging, typed conforming."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import schemas
from docfold.functions.scalars import pack_pair, split_list, unpack_pairs
from docfold.operators.aggregate import aggregate_distinct_objects, aggregate_names
from docfold.operators.cursor import Cursor, advance_cursor, next_page, scan_changed
from docfold.operators.validate import conform_documents, validate_documents

D = dt.datetime


def test_lists(spark):
    df = spark.createDataFrame([("f1", "p2", "Bo"), ("f1", "p1", "Ann"), ("f1", "p3", None), ("f1", "p1", "Ann"),
                                ("f2", "p9", "Zed")], "f string, pid string, name string")
    names = {r.f: r.names for r in aggregate_names(df, ["f"], "name").collect()}
    assert names == {"f1": ["Ann", "Ann", "Bo"], "f2": ["Zed"]}
    joined = {r.f: r.names for r in aggregate_names(df, ["f"], "name", "|").collect()}
    assert joined["f1"] == "Ann|Ann|Bo"
    objs = {r.f: [tuple(o) for o in r.objects]
            for r in aggregate_distinct_objects(df, ["f"], ["pid", "name"]).collect()}
    assert objs["f1"] == [("p1", "Ann"), ("p2", "Bo"), ("p3", None)]


def test_pairs(spark):
    df = spark.createDataFrame([("p1", "Ann"), ("p2", None), ("p3", "Bo Ray, Jr.")], "id string, name string")
    packed = "|".join(r.p for r in df.select(pack_pair(F.col("id"), F.col("name")).alias("p")).collect())
    assert packed == "p1,Ann|p2,|p3,Bo Ray, Jr."
    row = spark.createDataFrame([(packed,)], "s string").select(unpack_pairs(F.col("s")).alias("u"),
                                                                 split_list(F.lit("a||b")).alias("l")).collect()[0]
    assert [(u.id, u.name) for u in row.u] == [("p1", "Ann"), ("p2", ""), ("p3", "Bo Ray")]
    assert row.l == ["a", "", "b"]


ROOTS = [("f1", D(2021, 1, 1)), ("f2", D(2021, 1, 2)), ("f3", D(2021, 1, 2)), ("f4", D(2021, 1, 3)), ("f5", None)]


def test_cursor_paging(spark):
    df = spark.createDataFrame(ROOTS, "id string, updated_at timestamp_ntz")
    assert scan_changed(df, Cursor.epoch()).count() == 4
    cur, pages = Cursor.epoch(), []
    while True:
        page = next_page(df, cur, 2).collect()
        if not page:
            break
        pages.append([r.id for r in page])
        cur = advance_cursor(df.where(F.col("id").isin([r.id for r in page])), cur)
    assert pages == [["f1", "f2"], ["f3", "f4"]]
    assert (cur.updated_at, cur.id) == (D(2021, 1, 3), "f4")
    assert advance_cursor(df.where("false"), cur) == cur
    # A timestamp-only cursor compares time alone, strictly.
    assert scan_changed(df, Cursor(D(2021, 1, 2), None, "stored")).count() == 1


def test_validate_split(spark):
    docs = spark.createDataFrame([("g1", "Drama", None, None), (None, "X", None, None), ("g3", None, None, None)],
                                 schemas.GENRE_DOC)
    valid, rejects = validate_documents(docs, schemas.GENRE_DOC, "genre")
    assert [r.id for r in valid.collect()] == ["g1"]
    assert {(r.id, tuple(r.errors)) for r in rejects.collect()} == {
        (None, ("missing:id",)), ("g3", ("missing:name",))}


def test_conform_typed(spark):
    # Made-up rows with a rating given as text, one that is not a number, and an extra column.
    df = spark.createDataFrame([("g1", "Drama", "7.5", "extra"), ("g2", "Noir", "n/a", None)],
                               "id string, name string, rating string, budget string")
    schema = schemas.T.StructType([schemas.field("id", schemas.STR, True), schemas.field("name", schemas.STR),
                                   schemas.field("rating", schemas.DBL)])
    rows = {r.id: r for r in conform_documents(df, schema).collect()}
    assert rows["g1"].rating == 7.5 and rows["g1"].cast_errors == []
    assert rows["g2"].rating is None and rows["g2"].cast_errors == ["bad_type:rating"]
    assert "budget" not in conform_documents(df, schema).columns


def test_hot_key_split_matches_plain_join(spark):
    from docfold.operators.links import hot_keys, resolve_links
    # One made-up person holds most links; a dangling key and a null-free rest.
    links = spark.createDataFrame([("hot", f"f{i}") for i in range(300)] + [("p1", "f1"), ("p2", "f2"), ("gone", "f3")],
                                  "person_id string, filmwork_id string")
    people = spark.createDataFrame([("hot", "H"), ("p1", "A"), ("p2", "B"), ("p3", "C")], "id string, full_name string")
    assert hot_keys(links, "person_id", 10) == ["hot"]
    plain = sorted(map(tuple, resolve_links(links, people, "person_id").collect()))
    split = sorted(map(tuple, resolve_links(links, people, "person_id", split_hot=10).collect()))
    assert plain == split and len(plain) == 302


def test_list_items_that_do_not_convert_are_noted(spark):
    schema = T.StructType([schemas.field("id", schemas.STR, True), schemas.field("years", T.ArrayType(T.IntegerType())),
                           schemas.field("films", T.ArrayType(schemas.GENRE_FILM)), schemas.field("tags", T.ArrayType(schemas.STR))])
    made = "id int, years array<string>, films array<struct<id:int,imdb_rating:string,extra:int>>, tags string"
    rows = [(1, ["1", "x"], [(7, "8.5", 0), None], None), (2, ["1", None], [(8, "bad", 0)], "not a list"), (3, None, None, None)]
    got = {r.id: r for r in conform_documents(spark.createDataFrame(rows, made), schema).collect()}
    assert (got["1"].years, got["1"].cast_errors) == (None, ["bad_type:years"])
    assert got["1"].films[0].asDict() == {"id": "7", "title": None, "imdb_rating": 8.5} and got["1"].films[1] is None
    assert (got["2"].years, got["2"].cast_errors) == ([1, None], ["bad_type:films.imdb_rating", "bad_type:tags"])
    assert got["3"].cast_errors == []
