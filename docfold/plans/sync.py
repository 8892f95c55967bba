"""Incremental sync of the three indices from stored cursors.

The queries here are lazy DataFrames; ``run_sync`` and ``run_round`` are
the jobs that write index tables and rejects and commit cursors.

Sync semantics (per pipeline): the changed roots are those with a non-null
``updated_at`` after the cursor (see ``docfold.operators.cursor``).  Their
documents are rebuilt from the current children, validated, and upserted
whole by id; failures go to rejects; the new cursor is the greatest
``(updated_at, id)`` of all changed roots, rejected ones included.  Only the
root's timestamp is watched, so edits of children alone are not picked up
(see ``stale_movies_after_child_change``), and a row committed late with an
old timestamp is never loaded (see ``missed_late_changes``).
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import schemas
from docfold.operators.cursor import (EPOCH, Cursor, advance_cursor, at_or_before_cursor, effective_cursor_rows,
                                      next_page, rank_within, read_cursor, running_sum, scan_changed, time_literal)
from docfold.operators.links import restrict_to
from docfold.operators.validate import conform_documents, reject_rows, with_errors
from docfold.plans import documents as D
from docfold.session import ensure_checkpoint_dir, staged, work_dir
from docfold.sources.store import PART, KeyedTable, upsert_documents
from docfold.sources.tables import Catalog, scan_table

PIPELINES = ["movies", "genre", "person"]
ROOT_TABLE = {"movies": "filmwork", "genre": "genre", "person": "person"}
PAGE_SIZE = {"movies": 500, "genre": 500, "person": 2000}
BUILT_ROOTS = 1_000_000  # whose documents a paged sync builds together at first


# ---- cursors and backlogs ------------------------------------------------------

def effective_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Where each pipeline resumes: its stored cursor, or the epoch."""
    return effective_cursor_rows(Catalog(spark, root).sync_cursors, PIPELINES)


def pipeline_cursor(spark: SparkSession, root: str, pipeline: str) -> Cursor:
    return read_cursor(Catalog(spark, root).sync_cursors, pipeline)


def changed_roots_of(spark: SparkSession, root: str, pipeline: str, cursor: Cursor | None = None) -> DataFrame:
    c = Catalog(spark, root)
    cur = cursor or pipeline_cursor(spark, root, pipeline)
    return scan_changed(getattr(c, ROOT_TABLE[pipeline]), cur)


def changed_roots(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline, the roots changed since that pipeline's cursor."""
    parts = [changed_roots_of(spark, root, p).select(F.lit(p).alias("pipeline"), "id", "updated_at")
             for p in PIPELINES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def pending_counts(spark: SparkSession, root: str) -> DataFrame:
    """The backlog size of each pipeline, 0 when nothing is pending."""
    counts = changed_roots(spark, root).groupBy("pipeline").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(p,) for p in PIPELINES], "pipeline string")
    j = names.join(F.broadcast(counts.withColumnRenamed("pipeline", "p")), F.col("pipeline") == F.col("p"), "left")
    return j.select("pipeline", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pending"))


def next_movie_page(spark: SparkSession, root: str, size: int = PAGE_SIZE["movies"]) -> DataFrame:
    """The next page of changed films after the movies cursor, oldest first."""
    films = Catalog(spark, root).filmwork.select("id", "updated_at")
    return next_page(films, pipeline_cursor(spark, root, "movies"), size)


def sync_page_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every pipeline's backlog cut into fixed-size pages, with the cursor to store after each page."""
    return in_pages(changed_roots(spark, root))


def in_pages(backlog: DataFrame, sizes: dict[str, int] = PAGE_SIZE) -> DataFrame:
    """``backlog(pipeline, id, updated_at)`` with each root's page and the greatest (time, id) on it.

    Positions come from ``rank_within``, which numbers a large backlog
    without sorting it in one task.
    """
    ranked = rank_within(backlog, ["pipeline"], ["updated_at", "id"], "rank", few_groups=True)
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("pipeline")]
    paged = ranked.withColumn("page", F.ceil(F.col("rank") / size).cast("int"))
    ends = paged.groupBy("pipeline", "page").agg(F.max(F.struct("updated_at", "id")).alias("m"))
    ends = ends.select(F.col("pipeline").alias("p"), F.col("page").alias("pg"),
                       F.col("m.updated_at").alias("page_cursor_updated_at"), F.col("m.id").alias("page_cursor_id"))
    j = paged.join(F.broadcast(ends), (paged["pipeline"] == ends["p"]) & (paged["page"] == ends["pg"]), "inner")
    return j.select("pipeline", "id", "updated_at", "page", "page_cursor_updated_at", "page_cursor_id")


def missed_late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Film changes that landed after the movies cursor had passed their version time."""
    c = Catalog(spark, root)
    cur = read_cursor(c.sync_cursors, "movies")
    t = time_literal(cur.updated_at)
    ch = c.filmwork_changes.select("change_id", "id", "updated_at", "arrived_at").dropDuplicates(["change_id"])
    late = ch.where((F.col("arrived_at") > t) & at_or_before_cursor(cur))
    return late.select("change_id", "id", "updated_at", "arrived_at",
                       F.timestamp_diff("SECOND", F.col("updated_at"), F.col("arrived_at")).alias("lag_seconds"))


# ---- incremental documents ---------------------------------------------------------

def documents_for_roots(spark: SparkSession, root: str, pipeline: str, roots: DataFrame) -> DataFrame:
    """Documents of the given roots only: link tables are semi-joined to the roots first."""
    c = Catalog(spark, root)
    if pipeline == "movies":
        gl = restrict_to(c.genre_filmwork, roots, "filmwork_id")
        pl = restrict_to(c.person_filmwork, roots, "filmwork_id")
        return D.movie_documents(roots, c.genre, c.person, gl, pl)
    if pipeline == "genre":
        return D.genre_documents(roots, restrict_to(c.genre_filmwork, roots, "genre_id"), c.filmwork)
    if pipeline == "person":
        return D.person_documents(roots, restrict_to(c.person_filmwork, roots, "person_id"), c.filmwork)
    raise ValueError(pipeline)


def incremental_documents(spark: SparkSession, root: str, pipeline: str, cursor: Cursor | None = None) -> DataFrame:
    """Valid documents of the roots changed since the cursor."""
    schema = schemas.DOCUMENT_SCHEMAS[pipeline]
    roots = changed_roots_of(spark, root, pipeline, cursor)
    tagged = with_errors(documents_for_roots(spark, root, pipeline, roots), schema)
    return tagged.where(F.size("errors") == 0).select(*[f.name for f in schema.fields])


def movies_incremental_sync(spark: SparkSession, root: str) -> DataFrame:
    """One incremental sync of the movies index: the valid documents of changed films."""
    return incremental_documents(spark, root, "movies")


def genres_incremental_sync(spark: SparkSession, root: str) -> DataFrame:
    return incremental_documents(spark, root, "genre")


def persons_incremental_sync(spark: SparkSession, root: str) -> DataFrame:
    return incremental_documents(spark, root, "person")


def movies_target_after_sync(spark: SparkSession, root: str) -> DataFrame:
    """An existing movies table (films at or before the cursor) after upserting one sync."""
    c = Catalog(spark, root)
    cur = read_cursor(c.sync_cursors, "movies")
    loaded = c.filmwork.where(at_or_before_cursor(cur))
    start = valid_documents_for_roots(spark, root, "movies", loaded)
    return upsert_documents(start, movies_incremental_sync(spark, root), "id")


def valid_documents_for_roots(spark: SparkSession, root: str, pipeline: str, roots: DataFrame) -> DataFrame:
    schema = schemas.DOCUMENT_SCHEMAS[pipeline]
    tagged = with_errors(documents_for_roots(spark, root, pipeline, roots), schema)
    return tagged.where(F.size("errors") == 0).select(*[f.name for f in schema.fields])


# ---- the sync job -------------------------------------------------------------------

@dataclass(frozen=True)
class DocumentSpec:
    """A document kind: where its roots live and how their documents are built."""
    index: str
    root_table: str
    build: Callable[[SparkSession, str | dict, DataFrame], DataFrame]  # (spark, source, changed roots) -> documents
    schema: T.StructType
    cursor_key: str
    page_size: int | None = None
    ts: str = "updated_at"
    key: str = "id"


def pipeline_spec(pipeline: str, page_size: int | None = None) -> DocumentSpec:
    """One of the three built-in kinds."""
    return DocumentSpec(pipeline, ROOT_TABLE[pipeline], lambda spark, source, roots: documents_for_roots(spark, source, pipeline, roots),
                        schemas.DOCUMENT_SCHEMAS[pipeline], pipeline, page_size)


def _cursor_from_meta(meta: dict) -> Cursor | None:
    c = meta.get("cursor")
    if not c:
        return None
    return Cursor(dt.datetime.fromisoformat(c["updated_at"]), c.get("id"), "stored")


def paged_roots(changed: DataFrame, size: int, ts: str, key: str) -> tuple[DataFrame, list[tuple[int, int, Cursor]]]:
    """The changed roots with their page in ``PART``, and per page its number, its roots and the cursor after it.

    A page starts after the cursor of the one before and no root is on two pages.  Where roots repeat so that
    this fails, the pages end there; the caller takes the rest when it looks for roots after the last cursor.
    """
    ranked = rank_within(changed, [], [ts, key], "__rank")
    paged = ranked.withColumn(PART, F.ceil(F.col("__rank") / size).cast("int")).drop("__rank")
    place = F.struct(F.col(ts).alias("t"), F.col(key).alias("k"))
    found = paged.groupBy(PART).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"), F.max(place).alias("last")).orderBy(PART).collect()
    again = paged.groupBy(key).agg(F.sort_array(F.collect_set(PART)).alias("pages")).where(F.size("pages") > 1)
    again = again.agg(F.min(F.col("pages")[1])).first()[0]
    pages = []
    for page, n, first, last in found:
        end = pages[-1][2] if pages else None
        if page == again or end and first.t == end.updated_at and (end.id is None or first.k <= end.id):
            break
        pages.append((page, n, Cursor(last.t, last.k, "stored")))
    return paged, pages


def built_together(pages: list[tuple[int, int, Cursor]]) -> Iterator[list[tuple[int, int, Cursor]]]:
    """Runs of pages whose documents are built by one job, each up to four times as large as the one before.

    Every run reads the tables of children, so there are few; a load that stops has still kept a good part.
    """
    run, roots, most = [], 0, BUILT_ROOTS
    for page in pages:
        if run and roots + page[1] > most:
            yield run
            run, roots, most = [], 0, 4 * most
        run.append(page)
        roots += page[1]
    if run:
        yield run


def sync_documents(spark: SparkSession, spec: DocumentSpec, source: str | dict, store: str) -> dict:
    """Sync one kind of document into the keyed tables under ``store`` and return its metrics.

    Documents of many pages are built and written together (see
    ``built_together``), their rejects first.  Then one commit for each page
    records its rows with the new cursor.  A failure before that commit
    leaves the previous version and cursor in force, so a rerun produces the
    same target.  With no pending root nothing is written.  Without a page
    size the whole backlog is one page.
    """
    ensure_checkpoint_dir(spark)
    table = KeyedTable(spark, f"{store.rstrip('/')}/{spec.index}", spec.schema.fields[0].name)
    prev = table.latest_commit()
    cursor = (_cursor_from_meta(prev.meta) if prev else None) or read_cursor(Catalog(spark, source).sync_cursors, spec.cursor_key)
    totals = {"pipeline": spec.index, "pages": 0, "pending": 0, "loaded": 0, "rejected": 0}
    roots = scan_table(spark, source, spec.root_table)
    while True:
        changed = scan_changed(roots, cursor, spec.ts, spec.key)
        if spec.page_size:
            if changed.isEmpty():
                break
            paged, pages = paged_roots(changed, spec.page_size, spec.ts, spec.key)
        else:
            # One stable batch: documents, rejects and cursor all describe these rows.
            paged = staged(changed.withColumn(PART, F.lit(1)), "changed")
            end = advance_cursor(paged, cursor, spec.ts, spec.key)
            pages = [(1, 0, end)] if end != cursor else []
        for run in built_together(pages):
            for name, n in load_run(spark, spec, source, store, paged, run).items():
                totals[name] += n
            cursor = run[-1][2]
        if not spec.page_size:
            break
    return totals | {"cursor_updated_at": cursor.updated_at, "cursor_id": cursor.id}


def load_run(spark: SparkSession, spec: DocumentSpec, source: str | dict, store: str, paged: DataFrame,
             run: list[tuple[int, int, Cursor]]) -> dict[str, int]:
    """Build the documents of a run of pages, write them with their rejects, commit page by page and return the counts."""
    table = KeyedTable(spark, f"{store.rstrip('/')}/{spec.index}", spec.schema.fields[0].name)
    rejected = KeyedTable(spark, f"{store.rstrip('/')}/{spec.index}_rejects", ["pipeline", "id"])
    first, columns = run[0][0], spec.schema.fieldNames()
    changed = paged.where(F.col(PART).between(first, run[-1][0]))
    tagged = conform_documents(spec.build(spark, source, changed.drop(PART)), spec.schema)
    tagged = with_errors(tagged, spec.schema, F.col("cast_errors"))
    if len(run) > 1:
        places = changed.select(F.col(spec.key).cast(spec.schema[0].dataType).alias("__root"), PART).distinct()
        # A document under a key of its own goes with the first page.
        tagged = tagged.join(places, F.col(columns[0]).eqNullSafe(F.col("__root")), "left").drop("__root").fillna(first, [PART])
    else:
        tagged = tagged.withColumn(PART, F.lit(first))
    tagged = staged(tagged, "documents")
    counts = {page: (loaded, n) for page, loaded, n in tagged.groupBy(PART).agg(
        F.count(F.when(F.size("errors") == 0, 1)), F.count(F.lit(1))).collect()}
    # Every root first loses its old rejection, so a document that became valid is no longer listed.
    rejected.upsert(reject_rows(tagged, spec.schema, spec.index, columns[0]), schema=schemas.REJECTS,
                    remove=changed.select(F.lit(spec.index).alias("pipeline"), F.col(spec.key).alias("id")))
    metas = {}
    for page, _, end in run:
        loaded, n = counts.get(page, (0, 0))
        metas[page] = {"kind": "sync", "cursor": {"updated_at": end.updated_at.isoformat(), "id": end.id}, "loaded": loaded, "rejected": n - loaded}
    valid = tagged.where(F.size("errors") == 0)
    if len(run) > 1:
        table.upsert_parts(valid.select(*columns, PART), PART, metas, schema=spec.schema)
    else:
        table.upsert(valid.select(*columns), metas[first], schema=spec.schema)
    loaded, pending = (sum(c[k] for c in counts.values()) for k in (0, 1))
    return {"pages": len(run), "pending": pending, "loaded": loaded, "rejected": pending - loaded}


def run_sync(spark: SparkSession, source: str | dict, pipeline: str, store: str, page_size: int | None = None) -> dict:
    """Sync one of the built-in kinds (see ``sync_documents``)."""
    return sync_documents(spark, pipeline_spec(pipeline, page_size), source, store)


METRICS_SCHEMA = ("pipeline string, pending bigint, loaded bigint, rejected bigint, "
                  "cursor_updated_at timestamp_ntz, cursor_id string")
METRICS_COLUMNS = ["pipeline", "pending", "loaded", "rejected", "cursor_updated_at", "cursor_id"]


def round_metrics(spark: SparkSession, source: str | dict, store: str, page_sizes: dict[str, int] | None = None) -> list[dict]:
    """One round of the service: movies, then genre, then person, each from its own cursor."""
    return [run_sync(spark, source, p, store, (page_sizes or {}).get(p)) for p in PIPELINES]


def run_round(spark: SparkSession, source: str | dict, store: str, page_sizes: dict[str, int] | None = None) -> DataFrame:
    """Run one round and return the per-pipeline metrics, which are also written under ``store``.

    With ``page_sizes`` (by pipeline) progress is saved after every page, so a large first load can stop and resume.
    """
    metrics = spark.createDataFrame([tuple(m[c] for c in METRICS_COLUMNS) for m in round_metrics(spark, source, store, page_sizes)],
                                    METRICS_SCHEMA)
    path = f"{store.rstrip('/')}/_metrics/round-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    metrics.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def sync_round(spark: SparkSession, root: str) -> DataFrame:
    """Run one service round into a fresh store and return its load metrics."""
    return run_round(spark, root, work_dir(spark, "sync-round"))


def service_rounds(spark: SparkSession, sources: Iterable[str | dict], store: str, page_sizes: dict[str, int] = PAGE_SIZE,
                   interval_seconds: float = 60.0) -> Iterator[list[dict]]:
    """Run a paged round on each source in turn, with a pause in between, and yield its metrics.

    A service that never ends repeats one source: ``itertools.repeat(source)``.  A round
    that fails is logged and has no metrics; the next one goes on from the committed cursors.
    """
    for n, source in enumerate(sources):
        if n:
            time.sleep(interval_seconds)
        try:
            metrics = round_metrics(spark, source, store, page_sizes)
        except Exception:
            logging.getLogger(__name__).exception("round %d failed", n + 1)
            metrics = []
        yield metrics


def timestamp_cursor_losses(spark: SparkSession, root: str, size: int = PAGE_SIZE["movies"]) -> DataFrame:
    """Pages of a timestamp-only, strict-``>`` movies sync that would silently skip films.

    Each page takes the ``size`` oldest films after the cursor and stores
    its largest timestamp; films sharing that timestamp but left off the
    page are lost.  The walk is sequential, so it is computed as follows:

    1. distinct timestamps with their film counts and running totals S
       (``running_sum``), plus a virtual start with S = 0;
    2. for every position j, the position where a page starting after it
       ends: the first k with S_k >= S_j + size, found by ranking the
       targets among the running totals;
    3. the chain of page ends from the start by pointer doubling: each round
       doubles both the jump table and the set of known pages, so
       log2(pages) rounds of joins find every page.
    """
    ensure_checkpoint_dir(spark)
    f = Catalog(spark, root).filmwork.where(F.col("updated_at") > time_literal(EPOCH))
    counts = f.groupBy("updated_at").agg(F.count(F.lit(1)).alias("c"))
    pts = running_sum(counts, ["updated_at"], "c", "S", "j")
    # The virtual start before every film: position 0, nothing counted yet.
    start = spark.createDataFrame([(dt.datetime(1, 1, 1), 0, 0, 0)], "updated_at timestamp_ntz, c bigint, S bigint, j bigint")
    nodes = pts.select("updated_at", "c", "S", "j").unionByName(start).checkpoint(eager=True)
    n = nodes.agg(F.max("j")).collect()[0][0] or 0
    end = n + 1
    # Rank each target S_j + size among the running totals; targets sort before equal totals.
    queries = nodes.select((F.col("S") + size).alias("v"), F.lit(0).alias("tag"), F.col("j").alias("src"))
    points = nodes.where(F.col("j") > 0).select(F.col("S").alias("v"), F.lit(1).alias("tag"),
                                                F.lit(None).cast("bigint").alias("src"))
    ranked = running_sum(queries.unionByName(points).withColumn("w", F.lit(1)), ["v", "tag"], "w", "rank")
    nxt = ranked.where(F.col("tag") == 0).select(
        F.col("src"), (F.col("rank") - F.col("src")).alias("k"))
    jump = nxt.select(F.col("src"), F.when(F.col("k") > n, F.lit(end)).otherwise(F.col("k")).alias("dst"))
    jump = jump.unionByName(spark.createDataFrame([(end, end)], "src bigint, dst bigint")).checkpoint(eager=True)
    pages = spark.createDataFrame([(0, 0)], "node bigint, page bigint")
    step = 1
    while True:
        new = pages.join(jump, pages["node"] == jump["src"], "inner").where(F.col("dst") != end).select(
            F.col("dst").alias("node"), (F.col("page") + step).alias("page"))
        new = new.checkpoint(eager=True)
        if new.isEmpty():
            break
        pages = pages.unionByName(new).checkpoint(eager=True)
        a, b = jump.alias("a"), jump.alias("b")
        jump = a.join(b, F.col("a.dst") == F.col("b.src"), "inner").select(
            F.col("a.src").alias("src"), F.col("b.dst").alias("dst")).checkpoint(eager=True)
        step *= 2
    ends = pages.join(nodes, pages["node"] == nodes["j"], "inner").select(
        F.col("page").alias("p"), F.col("updated_at").alias("t"), F.col("S").alias("s_end")).checkpoint(eager=True)
    prev = ends.select((F.col("p") + 1).alias("p_next"), F.col("s_end").alias("s_prev"))
    out = ends.join(prev, ends["p"] == prev["p_next"], "inner").withColumn(
        "lost", F.col("s_end") - F.col("s_prev") - F.lit(size))
    return out.where(F.col("lost") > 0).select(F.col("p").cast("int").alias("page"),
                                               F.col("t").alias("cursor_updated_at"),
                                               F.col("lost").cast("bigint").alias("lost"))
