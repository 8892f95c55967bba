"""Queries over the film catalog: full builds, their rejects, and data-quality reports.

Every query takes ``(spark, root)``, where ``root`` is the folder holding the
source tables as Parquet, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import schemas
from docfold.functions.scalars import reorder_struct, sorted_list, split_list, unpack_pairs
from docfold.operators.aggregate import aggregate_names
from docfold.operators.links import attach_aggregate, filter_role, resolve_links
from docfold.operators.validate import validate_documents, with_errors
from docfold.plans import documents as D
from docfold.sources.tables import Catalog

PIPELINES = ("movies", "genre", "person")
# A person credited on more than 1/HOT_SHARE of all links is joined on its own (see ``resolve_links``).
HOT_SHARE = 1000


# ---- documents -------------------------------------------------------------

def build_documents(spark: SparkSession, root: str, pipeline: str, roots: DataFrame | None = None) -> DataFrame:
    """All documents of one index, before validation; ``roots`` stands for the root table when given."""
    c = Catalog(spark, root)
    if pipeline == "movies":
        return D.movie_documents(c.filmwork if roots is None else roots, c.genre, c.person, c.genre_filmwork, c.person_filmwork,
                                 split_hot=HOT_SHARE)
    if pipeline == "genre":
        return D.genre_documents(c.genre if roots is None else roots, c.genre_filmwork, c.filmwork)
    if pipeline == "person":
        return D.person_documents(c.person if roots is None else roots, c.person_filmwork, c.filmwork)
    raise ValueError(pipeline)


def tagged_documents(spark: SparkSession, root: str, pipeline: str, roots: DataFrame | None = None) -> DataFrame:
    """Documents with their validation ``errors`` (empty when valid)."""
    return with_errors(build_documents(spark, root, pipeline, roots), schemas.DOCUMENT_SCHEMAS[pipeline])


def valid_documents(spark: SparkSession, root: str, pipeline: str) -> DataFrame:
    return validate_documents(build_documents(spark, root, pipeline), schemas.DOCUMENT_SCHEMAS[pipeline], pipeline)[0]


def rejected_documents(spark: SparkSession, root: str, pipeline: str) -> DataFrame:
    return validate_documents(build_documents(spark, root, pipeline), schemas.DOCUMENT_SCHEMAS[pipeline], pipeline)[1]


def movies_full_build(spark: SparkSession, root: str) -> DataFrame:
    """One valid movie document per film, whatever its timestamp."""
    return valid_documents(spark, root, "movies")


def genres_full_build(spark: SparkSession, root: str) -> DataFrame:
    """One valid genre document per genre, embedding its distinct films."""
    return valid_documents(spark, root, "genre")


def persons_full_build(spark: SparkSession, root: str) -> DataFrame:
    """One valid person document per person, listing each film and role."""
    return valid_documents(spark, root, "person")


def movies_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Films whose movie document fails validation, with sorted reason codes."""
    return rejected_documents(spark, root, "movies")


def genres_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejected_documents(spark, root, "genre")


def persons_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejected_documents(spark, root, "person")


def checked_roots(spark: SparkSession, root: str, pipeline: str) -> DataFrame:
    """Genres or people with the single-valued fields of their documents and the documents' ``errors``.

    The errors are those of ``tagged_documents``, but they come from the few links
    that break a rule: no list of films is built.
    """
    c = Catalog(spark, root)
    roots, links, key = ((c.genre, c.genre_filmwork.withColumn("role", F.lit("")), "genre_id") if pipeline == "genre"
                         else (c.person.withColumnRenamed("full_name", "fullname"), c.person_filmwork, "person_id"))
    films = c.filmwork.select(F.col("id").alias("filmwork_id"), "title")
    untitled = links.join(films.where("title is null"), "filmwork_id", "left_semi").select(key, F.lit("missing:film_ids.title").alias("code"))
    no_role = links.where("role is null").join(films, "filmwork_id", "left_semi").select(key, F.lit("missing:film_ids.role").alias("code"))
    codes = untitled.unionByName(no_role).groupBy(F.col(key).alias("_id")).agg(F.collect_set("code").alias("codes"))
    schema = schemas.without_lists(schemas.DOCUMENT_SCHEMAS[pipeline])
    checked = roots.join(codes, F.col("id") == F.col("_id"), "left")
    return with_errors(checked, schema, F.col("codes")).select(*schema.fieldNames(), "errors")


def reject_reasons_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected documents per pipeline and error code, over all three builds."""
    tagged = {"movies": tagged_documents(spark, root, "movies"), **{p: checked_roots(spark, root, p) for p in ("genre", "person")}}
    codes = [t.select(F.lit(p).alias("pipeline"), F.explode("errors").alias("error")) for p, t in tagged.items()]
    return codes[0].unionByName(codes[1]).unionByName(codes[2]).groupBy("pipeline", "error").agg(F.count(F.lit(1)).alias("documents"))


def movie_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """The flat legacy row per film with pipe-joined lists."""
    c = Catalog(spark, root)
    return D.movie_source_rows(c.filmwork, c.genre, c.person, c.genre_filmwork, c.person_filmwork)


# ---- link reports ------------------------------------------------------------

def credits_by_film_role(spark: SparkSession, root: str) -> DataFrame:
    """Per film and exact role value: the credited (id, name) pairs and their count."""
    c = Catalog(spark, root)
    links = c.person_filmwork.select("person_id", "filmwork_id", "role")
    links = links.join(c.filmwork.select(F.col("id").alias("fid")), F.col("filmwork_id") == F.col("fid"),
                       "left_semi")
    j = resolve_links(links, c.person.select("id", "full_name"), "person_id", split_hot=HOT_SHARE)
    pair = F.struct(F.col("full_name").alias("name"), F.col("person_id").alias("id"))
    agg = j.groupBy("filmwork_id", "role").agg(sorted_list(F.collect_list(pair)).alias("m"),
                                               F.count(F.lit(1)).alias("credits"))
    return agg.select("filmwork_id", "role", reorder_struct(F.col("m"), ["id", "name"]).alias("members"), "credits")


def orphan_roots(spark: SparkSession, root: str) -> DataFrame:
    """Roots that will carry no children: films without genre, genres and people without films."""
    c = Catalog(spark, root)
    film_ids = c.filmwork.select(F.col("id").alias("fid"))
    gl = c.genre_filmwork.select("genre_id", "filmwork_id")
    gl_genre_ok = gl.join(c.genre.select(F.col("id").alias("gid")), F.col("genre_id") == F.col("gid"), "left_semi")
    gl_film_ok = gl.join(film_ids, F.col("filmwork_id") == F.col("fid"), "left_semi")
    pl_film_ok = c.person_filmwork.select("person_id", "filmwork_id").join(
        film_ids, F.col("filmwork_id") == F.col("fid"), "left_semi")
    movies = c.filmwork.select("id").join(gl_genre_ok, F.col("id") == F.col("filmwork_id"), "left_anti")
    genres = c.genre.select("id").join(gl_film_ok, F.col("id") == F.col("genre_id"), "left_anti")
    people = c.person.select("id").join(pl_film_ok, F.col("id") == F.col("person_id"), "left_anti")
    return (movies.select(F.lit("movie").alias("kind"), "id")
            .unionByName(genres.select(F.lit("genre").alias("kind"), "id"))
            .unionByName(people.select(F.lit("person").alias("kind"), "id")))


def _link_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct link values of both link tables with their row counts."""
    c = Catalog(spark, root)
    g = (c.genre_filmwork.groupBy("genre_id", "filmwork_id").agg(F.count(F.lit(1)).alias("rows"))
         .select(F.lit("genre_filmwork").alias("link_table"), F.col("genre_id").alias("entity_id"), "filmwork_id",
                 F.lit(None).cast("string").alias("role"), "rows"))
    p = (c.person_filmwork.groupBy("person_id", "filmwork_id", "role").agg(F.count(F.lit(1)).alias("rows"))
         .select(F.lit("person_filmwork").alias("link_table"), F.col("person_id").alias("entity_id"), "filmwork_id",
                 "role", "rows"))
    return g.unionByName(p)


def duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    """Link values stored in two or more rows; role compared exactly, null a value of its own."""
    return _link_values(spark, root).where(F.col("rows") > 1)


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct link values whose entity, film or both are missing, with their row counts."""
    c = Catalog(spark, root)
    v = _link_values(spark, root)
    entities = (c.genre.select(F.lit("genre_filmwork").alias("t"), F.col("id").alias("eid"))
                .unionByName(c.person.select(F.lit("person_filmwork").alias("t"), F.col("id").alias("eid")))
                .withColumn("entity_ok", F.lit(True)))
    films = c.filmwork.select(F.col("id").alias("fid"), F.lit(True).alias("film_ok"))
    j = v.join(entities, (v["link_table"] == entities["t"]) & (v["entity_id"] == entities["eid"]), "left")
    j = j.join(films, j["filmwork_id"] == films["fid"], "left")
    e_ok, f_ok = F.coalesce("entity_ok", F.lit(False)), F.coalesce("film_ok", F.lit(False))
    missing = F.when(~e_ok & ~f_ok, "both").when(~e_ok, "entity").when(~f_ok, "film")
    return j.where(~e_ok | ~f_ok).select("link_table", "entity_id", "filmwork_id", "role",
                                        missing.alias("missing"), "rows")


# ---- staleness ---------------------------------------------------------------

def stale_movies_after_child_change(spark: SparkSession, root: str) -> DataFrame:
    """Films with a genre or credited person edited after the film itself."""
    c = Catalog(spark, root)
    g = resolve_links(c.genre_filmwork.select("genre_id", "filmwork_id"), c.genre.select("id", "updated_at"),
                      "genre_id").select("filmwork_id", "updated_at")
    p = filter_role(c.person_filmwork.select("person_id", "filmwork_id", "role"), D.MOVIE_ROLES)
    p = resolve_links(p, c.person.select("id", "updated_at"), "person_id").select("filmwork_id", "updated_at")
    child = g.unionByName(p).groupBy("filmwork_id").agg(F.max("updated_at").alias("child_updated_at"))
    films = c.filmwork.select("id", "updated_at").where(F.col("updated_at").isNotNull())
    j = films.join(child, films["id"] == child["filmwork_id"], "inner")
    return j.where(F.col("child_updated_at") > F.col("updated_at")).select("id", "updated_at", "child_updated_at")


def stale_embeds_after_film_change(spark: SparkSession, root: str) -> DataFrame:
    """Genres and people that embed a film edited after the root itself."""
    c = Catalog(spark, root)
    films = c.filmwork.select(F.col("id").alias("fid"), F.col("updated_at").alias("fts"))

    def latest(links: DataFrame, key: str) -> DataFrame:
        j = links.select(key, "filmwork_id").join(films, F.col("filmwork_id") == F.col("fid"), "inner")
        return j.groupBy(key).agg(F.max("fts").alias("film_updated_at"))

    out = []
    for kind, roots, links, key in (("genre", c.genre, c.genre_filmwork, "genre_id"),
                                    ("person", c.person, c.person_filmwork, "person_id")):
        r = roots.select("id", "updated_at").where(F.col("updated_at").isNotNull())
        lf = latest(links, key)
        j = r.join(lf, r["id"] == lf[key], "inner").where(F.col("film_updated_at") > F.col("updated_at"))
        out.append(j.select(F.lit(kind).alias("kind"), "id", "updated_at", "film_updated_at"))
    return out[0].unionByName(out[1])


# ---- flat forms of nested children ------------------------------------------

def movie_nested_credits(spark: SparkSession, root: str) -> DataFrame:
    """One row per actor and writer object of each valid movie document (one pass over the documents)."""
    docs = movies_full_build(spark, root)

    def tagged(path: str):
        return F.coalesce(F.transform(F.col(path), lambda x, i: F.struct(
            F.lit(path).alias("path"), i.alias("ordinal"), x["id"].alias("id"), x["name"].alias("name"))),
            F.array().cast("array<struct<path:string,ordinal:int,id:string,name:string>>"))
    out = docs.select(F.col("id").alias("doc_id"), F.explode(F.concat(tagged("actors"), tagged("writers"))).alias("c"))
    return out.select("doc_id", "c.path", "c.ordinal", "c.id", "c.name")


def legacy_genre_split(spark: SparkSession, root: str) -> DataFrame:
    """The legacy pipe-joined genre string split back into pieces, as the original loader did."""
    c = Catalog(spark, root)
    names = resolve_links(c.genre_filmwork.select("genre_id", "filmwork_id"), c.genre.select("id", "name"), "genre_id")
    rows = attach_aggregate(c.filmwork.select("id"), aggregate_names(names.select("filmwork_id", "name"), ["filmwork_id"], "name", "|", "genre"))
    return rows.select("id", F.posexplode(split_list(F.col("genre"))).alias("ordinal", "genre"))


def legacy_credit_unpack(spark: SparkSession, root: str) -> DataFrame:
    """The legacy packed credit strings parsed back into (person_id, name) per piece (one pass over the rows)."""
    rows = movie_source_rows(spark, root)

    def pieces(path: str):
        return F.coalesce(F.transform(unpack_pairs(F.col(path)), lambda x, i: F.struct(
            F.lit(path).alias("path"), i.alias("ordinal"), x["id"].alias("person_id"), x["name"].alias("name"))),
            F.array().cast("array<struct<path:string,ordinal:int,person_id:string,name:string>>"))
    return rows.select("id", F.explode(F.concat(pieces("actors"), pieces("writers"))).alias("p")).select("id", "p.*")
