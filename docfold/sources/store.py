"""Keyed Parquet tables with atomic commits, for jobs that replace rows by key.

Plain Parquet has no ``MERGE``.  A keyed table is therefore a folder of
immutable data folders plus a commit log:

    <root>/data/v000001-<id>/...          the rows that one write added
    <root>/_log/000001.json               written last; names the data in force and any metadata
                                          such as the sync cursor

Most rows lie in hash buckets of the key.  A batch is first written as a page
of its own and laid over the buckets when the table is read, so a small batch
costs no more than its own rows.  Pages of a size are joined now and then, and
once all pages hold a good part of the table, they are merged into the buckets
that they touch.  The number of buckets doubles as the table grows; a bucket is
split when it is written anyway.

A commit file is created with create-if-absent, so a version is either
fully committed or invisible.  A file may hold several commits that follow
each other, one on a line, when their data was written together; it is named
after the first.  A job that fails after writing data but
before its commit leaves a folder that no reader sees.  Because the cursor
travels inside the commit file, the rows and the cursor that describes them
are committed together.

All file access goes through the Hadoop ``FileSystem`` of the path, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_ROWS = 1_000_000  # in a bucket, about, before their number doubles
JOINED_PAGES = 16  # pages of a size that are joined into one
MERGED_ROWS = 10_000  # pages with fewer rows are never merged into the buckets
MERGED_SHARE = 0.1  # of the table that pages may hold
COMMITS_TOGETHER = 100  # in one file, of parts that were written together
GONE = T.StructField("__gone", T.BooleanType())  # marks the keys that a page removes
PART = "__part"  # tells apart the parts of a page that are committed one by one; readers never see it


class HadoopFS:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self._path.getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def create_exclusive(self, p: str, text: str) -> bool:
        """Create ``p`` holding ``text``; False when it already exists.

        The text goes to a temporary file first, so a crash never leaves ``p`` half written.
        """
        made = self.path(f"{p}.{uuid.uuid4().hex}.tmp")
        out = self.fs.create(made, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        kind = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(kind, 1)
        options[0] = kind.NONE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(made.toUri(), self._conf)
        try:
            context.rename(self.fs.makeQualified(made), self.fs.makeQualified(self.path(p)), options)
        except Py4JJavaError as e:
            self.fs.delete(made, False)
            if "FileAlreadyExistsException" in e.java_exception.getClass().getName():
                return False
            raise
        return True

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()


@dataclass
class Commit:
    version: int
    meta: dict = field(default_factory=dict)
    buckets: dict[str, list] = field(default_factory=dict)  # "count:number" to its folder and rows; hash % count is the number
    # Folder, rows and how often it was joined; oldest first.  A page that is part of its folder also has the column
    # that says so, and its first and last value.
    pages: list[list] = field(default_factory=list)
    newest: list[str] | None = None  # columns that say which row of a key holds; without them the last one written does
    buckets_in: int | None = None  # the commit that lists the buckets, if not this one


class KeyedTable:
    """A table keyed by ``key`` whose versions are committed atomically."""

    def __init__(self, spark: SparkSession, root: str, key: str | list[str] = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.fs = HadoopFS(spark, self.root)

    # -- reading -----------------------------------------------------------

    def _versions(self) -> list[str]:
        return sorted((n for n in self.fs.list_names(f"{self.root}/_log") if n.endswith(".json")),
                      key=lambda n: int(n.split(".")[0]))

    def _commits_in(self, name: str) -> list[Commit]:
        return [Commit(**json.loads(line)) for line in self.fs.read_text(f"{self.root}/_log/{name}").splitlines()]

    def latest_commit(self) -> Commit | None:
        names = self._versions()
        if not names:
            return None
        last = self._commits_in(names[-1])[-1]
        if last.buckets_in:
            holding = [n for n in names if int(n.split(".")[0]) <= last.buckets_in][-1]
            last.buckets = next(c.buckets for c in self._commits_in(holding) if c.version == last.buckets_in)
        return last

    def commits(self) -> list[Commit]:
        """Every commit, oldest first."""
        return [c for n in self._versions() for c in self._commits_in(n)]

    def _load(self, folders: list[str], schema=None, page: bool = False, part: str | None = None) -> DataFrame | None:
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        if schema is not None:
            parts = [T.StructField(part, T.IntegerType())] if part and part not in schema.fieldNames() else []
            schema = T.StructType([*schema.fields, *[GONE] * page, *parts])
        if not folders:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        rows = reader.parquet(*[f"{self.root}/{f}" for f in folders])
        return rows if page else rows.drop(GONE.name, PART)

    def read(self, schema=None) -> DataFrame | None:
        """The committed table, or None when nothing was committed yet."""
        c = self.latest_commit()
        return self._load([], schema) if c is None else self._current(c, c.buckets.values(), schema)

    def read_keys(self, keys: DataFrame, schema=None) -> DataFrame | None:
        """The committed rows whose key appears in ``keys``, reading only the buckets those keys fall in."""
        c = self.latest_commit()
        if c is None:
            return self._load([], schema)
        rows = self._current(c, [c.buckets[b] for b in self._touched(c.buckets, keys)], schema)
        return None if rows is None else rows.join(keys.select(*self.key).distinct(), self.key, "left_semi")

    def _current(self, c: Commit, buckets, schema) -> DataFrame | None:
        below = self._load([folder for folder, _ in buckets], schema)
        return self._laid_over(below, self._last_rows(c.pages, c.newest, schema), c.newest) if c.pages else below

    def _last_rows(self, pages: list[list], newest: list[str] | None, schema=None) -> DataFrame:
        """For each key in ``pages``, the rows that hold, removed keys included."""
        rows, once = None, True  # once: no key can have rows of two turns
        for turn, (folder, found) in enumerate(groupby(pages, lambda page: page[0])):
            # Parts of a folder follow each other without gaps, so they are read as one.
            found = [page[3:] for page in found]
            column = found[0][0] if found[0] else None
            read = self._load([folder], schema, page=True, part=column)
            if column:
                read = read.where(F.col(column).between(found[0][1], found[-1][2]))
            read = read.withColumn("__turn", F.struct(F.lit(turn).alias("page"), (F.col(column) if column else F.lit(0)).alias("part"))).drop(PART)
            once = rows is None and (len(found) == 1 and found[0][1:2] == found[0][2:] or column in self.key)
            rows = read if rows is None else rows.unionByName(read)
        if newest:
            return upsert_newest(None, rows.drop("__turn"), self.key, newest)
        last = F.max("__turn").over(Window.partitionBy(*self.key))
        return (rows if once else rows.withColumn("__last", last).where("__turn = __last").drop("__last")).drop("__turn")

    def _laid_over(self, below: DataFrame | None, rows: DataFrame, newest: list[str] | None) -> DataFrame:
        """The rows ``below`` with those of ``_last_rows`` in place of their keys' rows."""
        live = rows.where(f"not {GONE.name}").drop(GONE.name)
        if below is None:
            return live
        keys = rows.select(*[F.col(k).alias(f"__{k}") for k in self.key]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in self.key]
        if newest:
            live = upsert_newest(below.join(keys, same, "left_semi"), live, self.key, newest)
        return below.join(keys, same, "left_anti").unionByName(live)

    def _touched(self, buckets: dict[str, list], keys: DataFrame) -> list[str]:
        """The buckets that may hold ``keys``: a list of names, the one thing fetched to the driver."""
        counts = sorted({int(b.split(":")[0]) for b in buckets})
        names = [F.concat(F.lit(f"{n}:"), self._bucket_of(n).cast("string")) for n in counts]
        found = keys.select(F.explode(F.array(*names)).alias("b")).distinct().collect() if names else []
        return sorted({r[0] for r in found} & buckets.keys())

    def _bucket_of(self, count: int):
        return F.pmod(F.xxhash64(*self.key), F.lit(count))

    # -- writing -----------------------------------------------------------

    def commit(self, df: DataFrame | None, meta: dict | None = None) -> Commit:
        """Replace all rows by ``df`` and commit them with ``meta``; None keeps the rows.

        Metadata stays in force until a later commit sets the same name.
        """
        prev = self.latest_commit() or Commit(0)
        if df is None:
            return self._write_log(prev, prev.buckets, prev.pages, prev.newest, meta)
        folder, rows = self._write(df, prev.version + 1)
        return self._write_log(prev, {"1:0": [folder, rows]}, [], None, meta)

    def upsert(self, batch: DataFrame, meta: dict | None = None, newest: list[str] | None = None,
               remove: DataFrame | None = None, schema=None) -> Commit:
        """Merge ``batch``, which is computed once, into the table by key.

        Without ``newest`` the rows of a batch replace all rows of their keys; with
        ``newest`` the row with the greatest ``newest`` columns holds, so late or
        repeated rows change nothing.  Keys in ``remove`` lose their rows first.
        """
        prev = self.latest_commit() or Commit(0)
        rows = batch.withColumn(GONE.name, F.lit(False))
        if remove is not None:
            gone = remove.select(*self.key).distinct().withColumn(GONE.name, F.lit(True))
            rows = rows.unionByName(gone, allowMissingColumns=True)
        folder, n = self._write(rows, prev.version + 1)
        if not prev.buckets and not prev.pages and remove is None:
            return self._write_log(prev, {"1:0": [folder, n]}, [], newest, meta)
        buckets, pages = prev.buckets, prev.pages + [[folder, n, 0]] * (n > 0)
        while len(pages) >= JOINED_PAGES and len({page[2] for page in pages[-JOINED_PAGES:]}) == 1:
            last = pages[-JOINED_PAGES:]
            folder, n = self._write(self._last_rows(last, newest, schema).hint("rebalance"), prev.version + 1)
            pages = pages[:-JOINED_PAGES] + [[folder, n, last[0][2] + 1]]
        if self._merge_is_due(buckets, pages):
            buckets, pages = self._merged(buckets, pages, newest, schema, prev.version + 1), []
        return self._write_log(prev, buckets, pages, newest, meta)

    def upsert_parts(self, batch: DataFrame, part: str, metas: dict[int, dict], schema=None) -> None:
        """Write ``batch`` once, then commit its parts one after another, each with its own metadata.

        The integer column ``part``, one of the key or else ``PART``, tells the parts apart.  ``metas``
        names all of them in ascending order; one without rows is committed all the same.  A part
        replaces all rows of its keys.  Parts are joined in the log alone, so a commit stays short
        however many there are, and up to ``COMMITS_TOGETHER`` of them share a file.
        """
        prev = self.latest_commit() or Commit(0)
        folder = self._new_folder(prev.version + 1)
        rows = batch.withColumn(GONE.name, F.lit(False)).repartitionByRange(part).sortWithinPartitions(part)
        rows.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema(batch.schema).parquet(f"{self.root}/{folder}")
        sizes = dict(written.groupBy(part).count().collect())
        waiting = []
        for left, (k, meta) in zip(range(len(metas) - 1, -1, -1), metas.items()):
            buckets, pages = prev.buckets, prev.pages + ([[folder, sizes[k], 0, part, k, k]] if k in sizes else [])
            while len(last := pages[-JOINED_PAGES:]) == JOINED_PAGES and len({(page[0], page[2]) for page in last}) == 1:
                pages = pages[:-JOINED_PAGES] + [[folder, sum(page[1] for page in last), last[0][2] + 1, part, last[0][4], last[-1][5]]]
            if not left and self._merge_is_due(buckets, pages):
                alone = not buckets and {page[0] for page in pages} == {folder}
                if alone and (part in self.key or written.groupBy(*self.key).agg(F.min(part).alias("a"), F.max(part).alias("b")).where("a < b").isEmpty()):
                    buckets, pages = {"1:0": [folder, sum(sizes.values())]}, []
                else:
                    buckets, pages = self._merged(buckets, pages, prev.newest, schema, prev.version + 1), []
            prev = self._next_commit(prev, buckets, pages, prev.newest, meta)
            waiting.append(prev)
            if not left or len(waiting) == COMMITS_TOGETHER:
                self._write_commits(waiting)
                waiting = []

    def _merge_is_due(self, buckets: dict[str, list], pages: list[list]) -> bool:
        held, waiting = (sum(x[1] for x in part) for part in (buckets.values(), pages))
        return waiting > max(MERGED_ROWS, MERGED_SHARE * held)

    def _merged(self, buckets: dict[str, list], pages: list[list], newest: list[str] | None, schema, version: int) -> dict[str, list]:
        """The buckets after writing those that ``pages`` touch again, split as far as the table's size asks."""
        rows = self._last_rows(pages, newest, schema)
        touched = self._touched(buckets, rows)
        count, total = max([1, *(int(b.split(":")[0]) for b in buckets)]), sum(x[1] for x in [*buckets.values(), *pages])
        while total > count * BUCKET_ROWS:
            count *= 2
        merged = self._laid_over(self._load([buckets[b][0] for b in touched], schema), rows, newest)
        folder = self._new_folder(version)
        # Small buckets get one file each; large ones are split over several writers.
        merged.withColumn("__bucket", self._bucket_of(count)).hint("rebalance", "__bucket").write.mode("errorifexists") \
            .partitionBy("__bucket").parquet(f"{self.root}/{folder}")
        written = {}
        if any(name.startswith("__bucket=") for name in self.fs.list_names(f"{self.root}/{folder}")):
            sizes = self.spark.read.parquet(f"{self.root}/{folder}").groupBy("__bucket").count().collect()
            written = {f"{count}:{b}": [f"{folder}/__bucket={b}", n] for b, n in sizes}
        return {b: x for b, x in buckets.items() if b not in touched} | written

    def _write(self, df: DataFrame, version: int) -> tuple[str, int]:
        """Write rows to a new folder; its name and their number."""
        folder = self._new_folder(version)
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        return folder, self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}").count()

    def _new_folder(self, version: int) -> str:
        # A unique name, so a rerun after a failed commit never meets the folder it left behind.
        return f"data/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def _write_log(self, prev: Commit, buckets: dict, pages: list, newest: list[str] | None, meta: dict | None) -> Commit:
        made = self._next_commit(prev, buckets, pages, newest, meta)
        self._write_commits([made])
        return made

    def _next_commit(self, prev: Commit, buckets: dict, pages: list, newest: list[str] | None, meta: dict | None) -> Commit:
        made = Commit(prev.version + 1, {**prev.meta, **(meta or {})}, buckets, pages, newest)
        if prev.version and buckets is prev.buckets:  # a long list is not repeated for every page
            made.buckets_in = prev.buckets_in or prev.version
        return made

    def _write_commits(self, made: list[Commit]) -> None:
        lines = [json.dumps({**vars(c), "buckets": {} if c.buckets_in else c.buckets}, default=str) for c in made]
        if not self.fs.create_exclusive(f"{self.root}/_log/{made[0].version:06d}.json", "\n".join(lines)):
            raise RuntimeError(f"concurrent commit of version {made[0].version} in {self.root}")


def upsert_documents(target: DataFrame | None, batch: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """The target with every batch row added, replacing whole rows of the same key.

    A missing target counts as empty.  The anti join and the union keep keys
    unique and make a repeated upsert of the same batch a no-op.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if target is None:
        return batch
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch)


def upsert_newest(target: DataFrame | None, batch: DataFrame, key: str | list[str], version_cols: list[str]) -> DataFrame:
    """Merge ``batch`` into ``target`` keeping, per key, the row with the greatest version.

    Unlike ``upsert_documents`` a late, older row never replaces a newer one,
    and merging the same rows twice changes nothing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    both = batch if target is None else target.unionByName(batch)
    other = [c for c in both.columns if c not in keys]
    order = [*version_cols, *[c for c in other if c not in version_cols]]
    best = both.groupBy(*keys).agg(F.max(F.struct(*order)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in other])
