"""Jobs that keep an index in step with the catalog beyond the plain root sync.

Paged rounds save progress page by page, the cascade refreshes films whose
children changed, and the reconciliation finds what no cursor ever carries
over: deleted roots and edits that left no newer timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import schemas
from docfold.operators.cursor import Cursor, advance_cursor, scan_changed, time_literal
from docfold.operators.links import filter_role, resolve_links
from docfold.operators.validate import reject_rows, with_errors
from docfold.plans import catalog, feed, sync
from docfold.plans import documents as D
from docfold.session import ensure_checkpoint_dir, staged, work_dir
from docfold.sources.store import KeyedTable
from docfold.sources.tables import Catalog

MOVIE_COLUMNS = [f.name for f in schemas.MOVIE.fields]
PAGE_SCHEMA = ("pipeline string, page int, pending bigint, loaded bigint, rejected bigint, "
               "cursor_updated_at timestamp_ntz, cursor_id string")


# ---- pages -----------------------------------------------------------------------

def page_history(spark: SparkSession, store: str) -> DataFrame:
    """The pages that syncs have committed under ``store``, in order, with their counts and cursors.

    Read from the commit log, so a round that stopped and went on lists every page once.
    """
    rows = []
    for pipeline in sync.PIPELINES:
        done = [c.meta for c in KeyedTable(spark, f"{store}/{pipeline}", "id").commits()
                if c.meta.get("kind") == "sync"]
        rows += [(pipeline, page, m["loaded"] + m["rejected"], m["loaded"], m["rejected"],
                  dt.datetime.fromisoformat(m["cursor"]["updated_at"]), m["cursor"]["id"])
                 for page, m in enumerate(done, 1)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def paged_sync_round(spark: SparkSession, root: str) -> DataFrame:
    """Run one service round page by page into a fresh store and return its pages."""
    store = work_dir(spark, "paged-round")
    sync.run_round(spark, root, store, sync.PAGE_SIZE)
    return page_history(spark, store)


def load_pages(spark: SparkSession, root: str, store: str, pipeline: str, size: int | None = None) -> DataFrame:
    """Write the valid documents of a pipeline's whole backlog page by page, and return its roots with their pages.

    Pages are cut over all changed roots, so a rejected one takes its place on
    one.  All documents are built and written together; then each page is
    committed in turn with the cursor that follows it.  A load that stops in
    between leaves whole pages and the cursor of the last of them.
    """
    ensure_checkpoint_dir(spark)
    schema, sizes = schemas.DOCUMENT_SCHEMAS[pipeline], sync.PAGE_SIZE if size is None else {pipeline: size}
    roots = staged(sync.changed_roots_of(spark, root, pipeline), "roots")
    paged = staged(sync.in_pages(roots.select(F.lit(pipeline).alias("pipeline"), "id", "updated_at"), sizes), "paged")
    tagged = with_errors(sync.documents_for_roots(spark, root, pipeline, roots), schema)
    tagged = staged(tagged.join(paged.select("id", "page").distinct(), "id"), "documents")
    KeyedTable(spark, f"{store}/{pipeline}_rejects", ["pipeline", "id"]).upsert(reject_rows(tagged, schema, pipeline))
    ends = paged.select("page", "page_cursor_updated_at", "page_cursor_id").distinct().orderBy("page").collect()
    KeyedTable(spark, f"{store}/{pipeline}_pages", "page").upsert_parts(
        tagged.where(F.size("errors") == 0).select("page", *schema.fieldNames()), "page",
        {page: {"cursor": {"updated_at": time.isoformat(), "id": last}} for page, time, last in ends})
    return paged


def load_backlog_pages(spark: SparkSession, root: str) -> DataFrame:
    """Load every pipeline's backlog page by page into a fresh store; each root with its page and the cursor stored after that."""
    store = work_dir(spark, "backlog-pages")
    parts = [load_pages(spark, root, store, p) for p in sync.PIPELINES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sync_page_documents(spark: SparkSession, root: str, size: int | None = None) -> DataFrame:
    """The valid documents of the movies backlog with the page that each was loaded with."""
    store = work_dir(spark, "movie-pages")
    load_pages(spark, root, store, "movies", size)
    return KeyedTable(spark, f"{store}/movies_pages", "page").read(
        T.StructType([T.StructField("page", T.IntegerType()), *schemas.MOVIE.fields]))


# ---- changes of children -------------------------------------------------------------

def refresh_causes(spark: SparkSession, root: str, films: Cursor, seen: dt.datetime) -> DataFrame:
    """Films to refresh and why: ``filmwork_id`` and the sorted ``causes``.

    ``film``: the row itself lies after the cursor ``films``.  ``genre``,
    ``person`` and ``link``: something its document shows is newer than
    ``seen``.  Causes are a handful of words, so their sets stay small.
    """
    c = Catalog(spark, root)
    after = time_literal(seen)

    def of_children(links: DataFrame, kind: str) -> DataFrame:
        found = F.array_compact(F.array(F.when(F.col("updated_at") > after, F.lit(kind)),
                                        F.when(F.col("created_at") > after, F.lit("link"))))
        return links.select("filmwork_id", F.explode(found).alias("cause"))

    genres = resolve_links(c.genre_filmwork.select("genre_id", "filmwork_id", "created_at"),
                           c.genre.select("id", "updated_at"), "genre_id")
    credits = filter_role(c.person_filmwork, D.MOVIE_ROLES).select("person_id", "filmwork_id", "created_at")
    people = resolve_links(credits, c.person.select("id", "updated_at"), "person_id", split_hot=catalog.HOT_SHARE)
    changed = scan_changed(c.filmwork, films).select(F.col("id").alias("filmwork_id"), F.lit("film").alias("cause"))
    causes = changed.unionByName(of_children(genres, "genre")).unionByName(of_children(people, "person"))
    return causes.groupBy("filmwork_id").agg(F.sort_array(F.collect_set("cause")).alias("causes"))


def newest_child_time(spark: SparkSession, root: str) -> dt.datetime | None:
    """The greatest timestamp among genres, people and links."""
    c = Catalog(spark, root)
    times = [c.genre.select("updated_at"), c.person.select("updated_at"),
             c.genre_filmwork.select("created_at"), c.person_filmwork.select("created_at")]
    maxima = [t.agg(F.max(t.columns[0]).alias("t")) for t in times]
    newest = maxima[0].unionByName(maxima[1]).unionByName(maxima[2]).unionByName(maxima[3])
    return newest.agg(F.max("t")).collect()[0][0]


def run_cascade_sync(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Refresh every film with a cause in the movies index and return those documents with their ``causes``.

    The commit keeps two marks, the film cursor and the newest child time
    seen, so a rerun with no change finds no film and writes nothing.
    """
    ensure_checkpoint_dir(spark)
    table = KeyedTable(spark, f"{store}/movies", "id")
    last = table.latest_commit()
    meta = last.meta if last else {}
    cursor = sync._cursor_from_meta(meta) or sync.pipeline_cursor(spark, root, "movies")
    seen = dt.datetime.fromisoformat(meta["children_seen"]) if "children_seen" in meta else cursor.updated_at
    newest = newest_child_time(spark, root)
    causes = refresh_causes(spark, root, cursor, seen)
    films = staged(Catalog(spark, root).filmwork.join(causes.withColumnRenamed("filmwork_id", "id"), "id"), "films")
    documents = sync.documents_for_roots(spark, root, "movies", films)
    tagged = staged(with_errors(documents.join(films.select("id", "causes"), "id"), schemas.MOVIE), "documents")
    valid = tagged.where(F.size("errors") == 0)
    if not films.isEmpty():
        end = advance_cursor(films.where(F.array_contains("causes", "film")), cursor)
        KeyedTable(spark, f"{store}/movies_rejects", ["pipeline", "id"]).upsert(
            reject_rows(tagged, schemas.MOVIE, "movies"), remove=films.select(F.lit("movies").alias("pipeline"), "id"))
        table.upsert(valid.select(*MOVIE_COLUMNS), {
            "kind": "cascade", "cursor": {"updated_at": end.updated_at.isoformat(), "id": end.id},
            "children_seen": max(filter(None, [newest, seen])).isoformat()}, schema=schemas.MOVIE)
    return valid.select(*MOVIE_COLUMNS, "causes")


def movies_cascade_sync(spark: SparkSession, root: str) -> DataFrame:
    """Films refreshed since the stored cursor for their own or their children's changes."""
    return run_cascade_sync(spark, root, work_dir(spark, "movies-cascade"))


# ---- reconciliation ------------------------------------------------------------------

def differing_fields(schema: T.StructType, ours: str, theirs: str) -> Column:
    """Sorted names of the fields in which two documents differ; lists compare as bags, a null list as an empty one."""
    def plain(side: str, field: T.StructField) -> Column:
        value = F.col(side)[field.name]
        if isinstance(field.dataType, T.ArrayType):
            return F.array_sort(F.coalesce(value, F.array().cast(field.dataType)))
        return value

    return F.array_compact(F.array(*[
        F.when(~plain(ours, f).eqNullSafe(plain(theirs, f)), F.lit(f.name))
        for f in sorted(schema.fields, key=lambda f: f.name)]))


def disagreements(held: DataFrame, source: DataFrame, index: str) -> DataFrame:
    """Documents of one index that ``held(id, document)`` (JSON text) and the typed ``source`` do not share."""
    schema = schemas.DOCUMENT_SCHEMAS[index]
    a = held.select(F.col("id").alias("held_id"), F.from_json("document", schema).alias("held"))
    b = source.select(F.col("id").alias("source_id"), F.struct(*[f.name for f in schema.fields]).alias("source"))
    both = a.join(b, F.col("held_id") == F.col("source_id"), "full_outer")
    status = F.when(F.col("held_id").isNull(), "missing").when(F.col("source_id").isNull(), "extra").otherwise("changed")
    fields = F.when(status == "changed", differing_fields(schema, "held", "source")).otherwise(
        F.array().cast("array<string>"))
    found = both.select(F.lit(index).alias("index_name"), F.coalesce("held_id", "source_id").alias("id"),
                        status.alias("status"), fields.alias("fields"))
    return found.where((F.col("status") != "changed") | (F.size("fields") > 0))


def index_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where the indices loaded from the document feed disagree with the documents of the source tables."""
    ensure_checkpoint_dir(spark)
    held = feed.feed_documents_load(spark, root).checkpoint(eager=True)
    parts = [disagreements(held.where(F.col("index_name") == p), catalog.valid_documents(spark, root, p), p)
             for p in sync.PIPELINES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
