"""Remove lines that documents share, keeping each in one document, reversibly and in increments.

The index has three tables.  *References* say which document holds which
line.  *Counts* say how many documents hold a line and which one keeps it: the
smallest id.  *Filters* hold a cuckoo filter for each shard of the
lines that a batch brought in; each batch has as many shards as its size
needs.  When documents arrive, only lines that a filter may know are looked up
in the counts, and all others are new.  When documents leave, the
counts of their lines are made again from the references that remain, and
lines that nobody holds any more leave the filters, so a line that was dropped
elsewhere comes back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.cuckoo import CuckooFilter
from docfold.llm.rows import read_documents, slices, stored, text_or_empty

LEAST_CODE_POINTS = 10
BATCHES = 2  # in which a whole corpus is indexed
SHARD_LINES = 500_000  # distinct lines in a shard, at most
WHITE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """The key of a lower-cased line, or None for lines too short to be compared."""
    line = line.strip(WHITE)
    if len(line) < LEAST_CODE_POINTS or len(line) < 4 * LEAST_CODE_POINTS and len(line.decode()) < LEAST_CODE_POINTS:
        return None
    return xxhash.xxh3_128_digest(line)


def line_references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Distinct lines of every document as ``(key, doc_id)``; documents without an id are left out."""
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            keys, source = [], []
            for k, text in enumerate(b["text"].to_pylist()):
                own = {line_key(line) for line in text.encode().lower().split(b"\n")} - {None}
                keys += own
                source += [k] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), b["doc_id"].take(pa.array(source, pa.int32()))],
                                             ["key", "doc_id"])

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    return texts.mapInArrow(convert, f"key binary, doc_id {texts.schema['doc_id'].dataType.simpleString()}")


def _numbers(keys: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8")[::2]


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


@dataclass(frozen=True)
class LineIndex:
    """The lines of all documents added so far.  Every change gives a new index and leaves this one as it was."""

    references: DataFrame | None = None  # key, doc_id
    counts: DataFrame | None = None  # key, shard and layer (its filter), n_docs, owner, version; the latest version of a key holds
    filters: DataFrame | None = None  # shard, shards (of its layer, a power of two), layer, cells
    shards: int = 1  # the most that a layer has
    version: int = 0

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> "LineIndex":
        """The index with more documents, whose ids must be new.  An id that is repeated counts once for each row."""
        return self._add_lines(stored(line_references(docs, id_col, text_col), "line-references"))

    def _add_lines(self, references: DataFrame) -> "LineIndex":
        lines = references.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("owner"))
        shards = 1 << (references.count() // SHARD_LINES).bit_length()
        version = self.version + 1
        lines = stored(lines.select("key", "n_docs", "owner", _shard(shards).alias("shard"), F.lit(version).alias("layer")), "new-lines")
        new = lines
        if self.filters is not None:
            tested = stored(self._tested(lines, max(shards, self.shards)), "tested-lines")
            new = tested.where("not known").drop("known")
            old = self._latest(tested.where("known").select("key")).where("n_docs > 0").select(
                "key", F.col("n_docs").alias("n"), F.col("owner").alias("o"), F.col("shard").alias("s"), F.col("layer").alias("l"))
            known = tested.where("known").join(old, "key", "left")
            # A line that the filter took for known by mistake has no count yet and is new as well.
            new = new.unionByName(known.where("n is null").select(*new.columns))
            lines = new.unionByName(known.where("n is not null").select(
                "key", (F.col("n_docs") + F.col("n")).alias("n_docs"), F.least("owner", "o").alias("owner"),
                F.col("s").alias("shard"), F.col("l").alias("layer")))
        counts = stored(lines.select("key", "n_docs", "owner", "shard", "layer", F.lit(version).alias("version")), "line-counts") \
            if self.filters is not None else lines.withColumn("version", F.lit(version))
        layer = stored(new.select("shard", "key").groupBy("shard").applyInArrow(
            lambda t: pa.table({"shard": t["shard"][:1], "shards": pa.array([shards], pa.int32()), "layer": pa.array([version], pa.int32()),
                                "cells": [CuckooFilter.of(_numbers(t["key"])).cells.tobytes()]}),
            "shard int, shards int, layer int, cells binary"), "line-filters")
        return LineIndex(_with(self.references, references), _with(self.counts, counts), _with(self.filters, layer),
                         max(shards, self.shards), version)

    def _tested(self, lines: DataFrame, parts: int) -> DataFrame:
        """``lines`` with a column ``known``: whether a filter may hold them.

        Lines are dealt over ``parts``, a power of two that no layer's number of shards exceeds,
        and a filter goes to every part that may have lines of its shard.
        """
        def test(lines: pa.Table, filters: pa.Table) -> pa.Table:
            keys = _numbers(lines["key"])
            known = np.zeros(len(keys), bool)
            for cells in filters["cells"].to_pylist():
                known |= CuckooFilter(np.frombuffer(cells, np.uint16)).holds(keys)
            return lines.drop_columns("part").append_column("known", pa.array(known))

        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema)
        filters = self.filters.select(F.explode(F.sequence("shard", F.lit(parts - 1), "shards")).alias("part"), "cells")
        return lines.withColumn("part", _shard(parts)).groupBy("part").cogroup(filters.groupBy("part")).applyInArrow(
            test, f"{kinds}, known boolean")

    def _latest(self, keys: DataFrame | None = None) -> DataFrame:
        """The current counts, of all lines or of some."""
        counts = self.counts if keys is None else self.counts.join(keys, "key", "left_semi")
        if self.version == 1:
            return counts
        newest = F.max_by(F.struct("n_docs", "owner", "shard", "layer"), "version").alias("x")
        return counts.groupBy("key").agg(newest).select("key", "x.*")

    def remove(self, ids: DataFrame) -> "LineIndex":
        """The index without the documents whose ids the first column of ``ids`` holds."""
        if self.references is None:
            return self
        ids = stored(ids.select(F.col(ids.columns[0]).alias("doc_id")).distinct(), "removed-documents")
        touched = stored(self.references.join(ids, "doc_id", "left_semi").select("key").distinct(), "touched-lines")
        references = self.references.join(ids, "doc_id", "left_anti")
        left = references.join(touched, "key", "left_semi").groupBy("key").agg(
            F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("owner"))
        version = self.version + 1
        filed = self._latest(touched).select("key", "shard", "layer")
        counts = stored(filed.join(left, "key", "left").select(
            "key", F.coalesce("n_docs", F.lit(0).cast("long")).alias("n_docs"), "owner", "shard", "layer",
            F.lit(version).alias("version")), "line-counts")

        def forget(filters: pa.Table, lines: pa.Table) -> pa.Table:
            kept = CuckooFilter(np.frombuffer(filters["cells"][0].as_py(), np.uint16).copy())
            kept.remove(_numbers(lines["key"]))
            return filters.set_column(3, "cells", pa.array([kept.cells.tobytes()], pa.binary()))

        gone = counts.where("n_docs = 0").select("shard", "layer", "key")
        filters = stored(self.filters.groupBy("shard", "layer").cogroup(gone.groupBy("shard", "layer")).applyInArrow(
            forget, "shard int, shards int, layer int, cells binary"), "line-filters")
        return replace(self, references=references, counts=_with(self.counts, counts), filters=filters, version=version)

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Rows ``(doc_id, n_lines, n_dropped, text)``: indexed documents without the lines that others keep.

        A null or empty text is one empty line.  Short lines and documents
        without an id stay whole.
        """
        shared = self._latest().where("n_docs > 1").select("key", "owner")
        dropped = (self.references.join(shared, "key").where("doc_id > owner")
                   .groupBy("doc_id").agg(F.collect_set("key").alias("dropped")).withColumnRenamed("doc_id", "_id"))

        def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in slices(batches):
                rows = []
                for text, keys in zip(b["text"].to_pylist(), b["dropped"].to_pylist()):
                    lines = text.split("\n")
                    gone = set(keys or ())
                    stay = [x for x in lines if line_key(x.encode().lower()) not in gone] if gone else lines
                    rows.append((len(lines), len(lines) - len(stay), "\n".join(stay)))
                n, d, t = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(n, pa.int64()), pa.array(d, pa.int64()), pa.array(t, pa.string())],
                                                 ["doc_id", "n_lines", "n_dropped", "text"])

        texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
        kind = texts.schema["doc_id"].dataType.simpleString()
        return texts.join(dropped, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "dropped").mapInArrow(
            convert, f"doc_id {kind}, n_lines long, n_dropped long, text string")


def index_lines(docs: DataFrame, batches: int = BATCHES, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """An index of all ``docs``, whose texts are read once and whose lines are added in batches of whole documents.

    From the second batch on, the filters spare most new lines the search among those counted before.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    references = stored(line_references(docs, id_col, text_col).withColumn("batch", batch), "line-references")
    index = LineIndex()
    for k in range(batches):
        index = index._add_lines(references.where(F.col("batch") == k).drop("batch"))
    return index


def _with(old: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if old is None else old.unionByName(new)


def line_deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of lines, of those dropped, and a digest of what stays."""
    docs = read_documents(spark, root)
    return index_lines(docs).clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
