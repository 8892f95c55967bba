"""Exact deduplication of whole texts, with the most copied texts settled before any shuffle.

Two texts are equal when they are identical after all white space is deleted.
Of equal texts the longest original stays, then the smallest id.

A text that a third of all rows repeat would send a third of the table to one
task.  A mergeable frequent-items summary (Misra-Gries counters, kept by
``approx_top_k``) names such digests first.  Their winners are then found
exactly by a partial aggregation, broadcast (at most ``HEAVY`` rows) and
matched where the rows are.  All other digests are shuffled as usual.  The
summary only picks the route of a row, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.rows import WHITE_SPACE, read_documents, saved, tag_rows, text_or_empty, without_rows

HEAVY = 1000  # digests settled by broadcast, at most
COUNTERS = 16384  # counters of the summary


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it stays.

    Columns: ``_row`` (see ``tag_rows``), ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``, the digest of the text
    without white space.  A null text counts as empty, and empty texts are
    equal to each other.  Null ids come after all others.  When an id is
    repeated, exactly one of its rows can stay.  No rows give no rows.
    """
    text = text_or_empty(text_col)
    keyed = saved(tag_rows(docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))).select(
        "_row", "doc_id", F.sha2(F.regexp_replace("text", f"{WHITE_SPACE}+", ""), 256).alias("digest"),
        F.length("text").alias("n_chars")))
    frequent = keyed.agg(F.expr(f"approx_top_k(digest, {HEAVY}, {COUNTERS})").alias("top")).select(
        F.explode("top").alias("top")).where("top.count > 1").select(F.col("top.item").alias("digest"))
    heavy = saved(_winners(keyed.join(F.broadcast(frequent), "digest")))
    settled = keyed.join(F.broadcast(heavy), "digest")
    others = keyed.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
    rest = others.join(_winners(others), "digest")
    return settled.unionByName(rest).select(
        "_row", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("best._row")).alias("kept"), F.col("digest").alias("text_sha256"))


def _winners(keyed: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                          "doc_id", "_row"))
    return keyed.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns unchanged."""
    dropped = exact_groups(docs, id_col, text_col).where(~F.col("kept")).select("_row")
    return without_rows(docs, dropped)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id that stands for its text, the group's size and the text's digest."""
    return exact_groups(read_documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
