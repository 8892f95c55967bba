"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Every distinct fingerprint is compared once, whatever the number of copies.
Two fingerprints within ``max_bits`` bits agree on all but ``max_bits`` of the
blocks into which the 64 bits are cut, so sorting by each choice of remaining
blocks brings every such pair together.  Inside such a run, a table of Hamming
distances to reference fingerprints (pivots) discards most pairs: by the
triangle inequality, no coordinate of a close pair differs by more than
``max_bits``.  Survivors are verified, and only links that join two parts of a
run are kept, so a run never yields more links than members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.components import connected_components
from docfold.llm.rows import ROW_MARK, read_documents, saved, slices, tag_rows, text_or_empty, without_rows

SEED = 42
BLOCKS = 6
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
CHUNK = 1 << 15  # shingles hashed, and rows of a run compared, at a time


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of all word shingles, repeats included; zero for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, CHUNK):
        part = words[start:min(start + CHUNK, last) + shingle_words - 1]
        grams = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Rows ``(_row, doc_id, fingerprint)`` with the fingerprint as a signed 64-bit number."""
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            values = np.array([fingerprint(t, shingle_words) for t in b["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b["_row"], b["doc_id"], pa.array(values.view(np.int64))],
                                             ["_row", "doc_id", "fingerprint"])

    rows = tag_rows(docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")))
    return rows.mapInArrow(convert, f"_row {ROW_MARK}, doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def block_masks(max_bits: int) -> list[int]:
    """Masks that each leave out ``max_bits`` of the blocks, as signed 64-bit numbers."""
    blocks = max(BLOCKS, max_bits + 1)
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(keep) for keep in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_run(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links, at most one fewer than members, that join all members within ``max_bits`` bits of each other."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    ends = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    parent = list(range(len(prints)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    for i in range(len(prints) - 1):
        for start in range(i + 1, ends[i], CHUNK):
            others = slice(start, min(start + CHUNK, ends[i]))
            near = start + np.flatnonzero((np.abs(table[others] - table[i]) <= max_bits).all(1))
            for j in near[np.bitwise_count(prints[near] ^ prints[i]) <= max_bits].tolist():
                if (a := root(i)) != (b := root(j)):
                    parent[b] = a
                    links.append((i, j))
    return [(int(prints[i]), int(prints[j])) for i, j in links]


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that join exactly those reachable in steps of ``max_bits`` bits."""
    masks = block_masks(max_bits)

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)
        for b in batches:
            rows = np.vstack([rest, np.column_stack([b[c].to_numpy() for c in ("choice", "bits", "fingerprint")])])
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
            yield link_runs(rows, np.concatenate([[0], cuts]))
            rest = rows[cuts[-1] if len(cuts) else 0:]  # the last run may go on in the next batch
        yield link_runs(np.vstack([rest, np.full((1, 3), -1)]), np.array([0, len(rest)]))

    def link_runs(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        links = []
        for k in np.flatnonzero(np.diff(starts) > 1):
            links += link_run(rows[starts[k]:starts[k + 1], 2].view(np.uint64), max_bits)
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    choices = F.explode(F.array(*[F.struct(F.lit(k).cast("long").alias("choice"), F.lit(m).cast("long").alias("mask"))
                                  for k, m in enumerate(masks)]))
    keyed = distinct.select("fingerprint", choices.alias("c")).select(
        "c.choice", F.col("fingerprint").bitwiseAND(F.col("c.mask")).alias("bits"), "fingerprint")
    return keyed.repartition("choice", "bits").sortWithinPartitions("choice", "bits").mapInArrow(convert, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: its fingerprint and the smallest id reachable over close fingerprints.

    Columns: ``_row`` (see ``tag_rows``), ``doc_id``, ``fingerprint`` (signed),
    ``component_id`` and ``stays``, true for one row of each component, that of
    the smallest id.  Null, empty and blank texts share fingerprint zero and
    link like any other.  Null ids never name a component unless it has no
    other id.  No rows give no rows.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    classes = saved(prints.groupBy("fingerprint").agg(first))
    parts = connected_components(close_links(classes.select("fingerprint"), max_bits))
    joined = saved(classes.join(parts, classes["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    best = joined.groupBy("component").agg(F.min("first").alias("best"))
    named = joined.join(best, "component").select(F.col("fingerprint").alias("_f"), "best")
    return prints.join(named, prints["fingerprint"] == named["_f"]).select(
        "_row", "doc_id", "fingerprint", F.col("best.doc_id").alias("component_id"),
        (F.col("_row") == F.col("best._row")).alias("stays"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of every component of near duplicates, all columns unchanged."""
    dropped = near_duplicates(docs, id_col, text_col, shingle_words, max_bits).where(~F.col("stays")).select("_row")
    return without_rows(docs, dropped)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the id of its component."""
    return near_duplicates(read_documents(spark, root)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
