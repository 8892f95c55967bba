"""Builders of the three search documents from the normalized film catalog.

Plan shape, for every builder:

* links are first reduced to what the document needs (roles filtered,
  repeated links deduplicated where the document is a set), so the
  shuffles move narrow rows;
* children are aggregated per root *before* the root is joined, which
  avoids a cross product of genres and credits;
* a single ``groupBy`` collects every list of a root in one shuffle (the
  genres and the three credit roles are a tagged union, not four joins);
* roots are left-joined to that aggregate, so every root yields exactly one
  document.

Lists are sorted (ascending, nulls first, strings by code point) so that a
document does not depend on partitioning, and empty lists are written as
null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.scalars import default_rating, null_if_empty, pack_pair, reorder_struct, sorted_list
from docfold.operators.aggregate import aggregate_distinct_objects
from docfold.operators.links import attach_aggregate, filter_role, resolve_links

MOVIE_ROLES = ["actor", "director", "writer"]
GENRE_TAG = "genre"  # kind of genre rows in the children union; credits carry one of MOVIE_ROLES


def movie_children(genres: DataFrame, people: DataFrame, genre_links: DataFrame,
                   person_links: DataFrame, split_hot: int | None = None) -> DataFrame:
    """Genres and movie credits of each film as one tagged table.

    Columns: ``filmwork_id``, ``kind`` (the genre tag or the role), ``name``
    and ``pid`` (the person id, null for genres).  Links whose genre or person
    is missing are dropped by the inner joins; repeated links repeat.
    ``split_hot`` joins the most credited people separately (see
    ``resolve_links``).
    """
    g = resolve_links(genre_links.select("genre_id", "filmwork_id"), genres.select("id", "name"), "genre_id")
    g = g.select("filmwork_id", F.lit(GENRE_TAG).alias("kind"), "name", F.lit(None).cast("string").alias("pid"))
    c = filter_role(person_links.select("person_id", "filmwork_id", "role"), MOVIE_ROLES)
    c = resolve_links(c, people.select("id", "full_name"), "person_id", split_hot=split_hot)
    c = c.select("filmwork_id", F.col("role").alias("kind"), F.col("full_name").alias("name"),
                 F.col("person_id").alias("pid"))
    return g.unionByName(c)


def aggregate_movie_children(children: DataFrame) -> DataFrame:
    """One row per film: sorted genre names, per-role name lists and (name, id) pairs.

    The narrow rows are brought together by film first, then gathered into one
    sorted list from which all others are taken, so every name moves once.
    """
    child = F.struct("kind", "name", F.col("pid").alias("id"))
    films = children.repartition("filmwork_id").groupBy("filmwork_id").agg(sorted_list(F.collect_list(child)).alias("children"))

    def of_kind(kind: str) -> Column:
        return F.filter("children", lambda x: x["kind"] == kind)

    def names(kind: str) -> Column:
        return F.array_compact(F.transform(of_kind(kind), lambda x: x["name"]))

    lists = [names(GENRE_TAG).alias("genre_list")]
    for r in MOVIE_ROLES:
        lists.append(names(r).alias(f"{r}_names"))
        lists.append(F.transform(of_kind(r), lambda x: F.struct(x["name"].alias("name"), x["id"].alias("id"))).alias(f"{r}_pairs"))
    return films.select("filmwork_id", *lists)


def movie_documents(films: DataFrame, genres: DataFrame, people: DataFrame, genre_links: DataFrame,
                    person_links: DataFrame, split_hot: int | None = None) -> DataFrame:
    """One movie document per film row (see ``docfold.schemas.MOVIE``)."""
    agg = aggregate_movie_children(movie_children(genres, people, genre_links, person_links, split_hot))
    root = films.select("id", "title", "description", "rating")
    j = attach_aggregate(root, agg)
    return j.select(
        "id",
        default_rating(F.col("rating")).alias("imdb_rating"),
        null_if_empty(F.col("genre_list")).alias("genre"),
        "title",
        "description",
        F.when(F.size("director_names") > 0, F.array_join("director_names", "|")).alias("director"),
        null_if_empty(F.col("actor_names")).alias("actors_names"),
        null_if_empty(F.col("writer_names")).alias("writers_names"),
        null_if_empty(reorder_struct(F.col("actor_pairs"), ["id", "name"])).alias("actors"),
        null_if_empty(reorder_struct(F.col("writer_pairs"), ["id", "name"])).alias("writers"),
    )


def movie_source_rows(films: DataFrame, genres: DataFrame, people: DataFrame, genre_links: DataFrame,
                      person_links: DataFrame) -> DataFrame:
    """The flat legacy row per film: every list pipe-joined, credits packed as ``id,name``."""
    agg = aggregate_movie_children(movie_children(genres, people, genre_links, person_links))
    root = films.select("id", "title", "description", "rating")
    j = attach_aggregate(root, agg)

    def joined(c):
        return F.when(F.size(c) > 0, F.array_join(c, "|"))

    def packed(c):
        return F.when(F.size(c) > 0, F.array_join(F.transform(c, lambda x: pack_pair(x["id"], x["name"])), "|"))

    return j.select(
        "id",
        default_rating(F.col("rating")).alias("imdb_rating"),
        joined(F.col("genre_list")).alias("genre"),
        "title",
        "description",
        joined(F.col("director_names")).alias("director"),
        joined(F.col("actor_names")).alias("actors_names"),
        joined(F.col("writer_names")).alias("writers_names"),
        packed(F.col("actor_pairs")).alias("actors"),
        packed(F.col("writer_pairs")).alias("writers"),
    )


def genre_film_links(genre_links: DataFrame, films: DataFrame) -> DataFrame:
    """Distinct (genre_id, film id, title, imdb_rating) over links to existing films.

    Repeated links are removed with a shuffle on the whole link value, which
    spreads even the most popular genre evenly before its list is built.
    Used by the flat child tables; documents use ``aggregate_distinct_objects``.
    """
    links = genre_links.select("genre_id", "filmwork_id").distinct()
    f = films.select(F.col("id").alias("fid"), "title", F.col("rating").alias("imdb_rating"))
    j = links.join(f, links["filmwork_id"] == f["fid"], "inner")
    return j.select("genre_id", F.col("fid").alias("id"), "title", "imdb_rating")


def genre_documents(genres: DataFrame, genre_links: DataFrame, films: DataFrame) -> DataFrame:
    """One genre document per genre row, embedding its distinct films."""
    links = genre_links.select("genre_id", "filmwork_id")
    f = films.select(F.col("id").alias("fid"), "title", F.col("rating").alias("imdb_rating"))
    films_of = links.join(f, links["filmwork_id"] == f["fid"], "inner").withColumnRenamed("fid", "id")
    agg = aggregate_distinct_objects(films_of, ["genre_id"], ["id", "title", "imdb_rating"], "films")
    j = attach_aggregate(genres.select("id", "name", "description"), agg, agg_key="genre_id")
    return j.select("id", "name", "description", null_if_empty(F.col("films")).alias("film_ids"))


def person_film_links(person_links: DataFrame, films: DataFrame) -> DataFrame:
    """Distinct (person_id, film id, title, imdb_rating, role) over links to existing films."""
    links = person_links.select("person_id", "filmwork_id", "role").distinct()
    f = films.select(F.col("id").alias("fid"), "title", F.col("rating").alias("imdb_rating"))
    j = links.join(f, links["filmwork_id"] == f["fid"], "inner")
    return j.select("person_id", F.col("fid").alias("id"), "title", "imdb_rating", "role")


def person_documents(people: DataFrame, person_links: DataFrame, films: DataFrame) -> DataFrame:
    """One person document per person row, listing each distinct film and role."""
    links = person_links.select("person_id", "filmwork_id", "role").distinct()
    f = films.select(F.col("id").alias("fid"), "title", F.col("rating").alias("imdb_rating"))
    films_of = links.join(f, links["filmwork_id"] == f["fid"], "inner").withColumnRenamed("fid", "id")
    agg = aggregate_distinct_objects(films_of, ["person_id"], ["id", "title", "imdb_rating", "role"], "films")
    j = attach_aggregate(people.select("id", "full_name"), agg, agg_key="person_id")
    return j.select("id", F.col("full_name").alias("fullname"), null_if_empty(F.col("films")).alias("film_ids"))
