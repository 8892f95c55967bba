"""Sync cursors, change detection, pages and distributed ranking.

A cursor is the pair ``(updated_at, id)`` of the last root a pipeline
loaded.  Roots are compared with it time first, then id as text, so that
roots sharing one timestamp across a page boundary are neither skipped nor
taken twice.  A timestamp-only cursor (null id) keeps strict ``>`` on time.

Only the cursor (one row per pipeline) ever reaches the driver: it becomes
literals in the filter, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.session import ensure_checkpoint_dir, staged

EPOCH = dt.datetime(1970, 1, 1)


def time_literal(t: dt.datetime) -> Column:
    """``t`` as a constant without zone; going through text keeps the driver's own time zone out of it."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Cursor:
    updated_at: dt.datetime
    id: str | None
    origin: str  # 'stored' or 'epoch'

    @staticmethod
    def epoch() -> "Cursor":
        return Cursor(EPOCH, None, "epoch")


def effective_cursor_rows(cursors: DataFrame, pipelines: list[str]) -> DataFrame:
    """One row per pipeline: the stored cursor, or the epoch when none (or a null time) is stored."""
    spark = cursors.sparkSession
    names = spark.createDataFrame([(p,) for p in pipelines], "pipeline string")
    stored = cursors.where(F.col("pipeline").isin(pipelines)).select(F.col("pipeline").alias("p"), F.col("updated_at").alias("t"), F.col("id").alias("k"))
    j = names.join(F.broadcast(stored), names["pipeline"] == stored["p"], "left")
    has = F.col("t").isNotNull()
    return j.select(
        "pipeline",
        F.when(has, F.col("t")).otherwise(time_literal(EPOCH)).alias("cursor_updated_at"),
        F.when(has, F.col("k")).alias("cursor_id"),
        F.when(has, "stored").otherwise("epoch").alias("origin"))


def read_cursor(cursors: DataFrame, pipeline: str) -> Cursor:
    """The effective cursor of one pipeline, fetched to the driver (one row)."""
    rows = effective_cursor_rows(cursors, [pipeline]).collect()
    r = rows[0]
    return Cursor(r["cursor_updated_at"], r["cursor_id"], r["origin"])


def after_cursor(cursor: Cursor, ts: str = "updated_at", key: str = "id") -> Column:
    """Rows with a non-null time strictly after the cursor: keyset comparison on (time, id)."""
    t = time_literal(cursor.updated_at)
    c = F.col(ts)
    if cursor.id is None:
        return c.isNotNull() & (c > t)
    # The redundant ``c >= t`` lets Parquet skip row groups on min/max statistics.
    return c.isNotNull() & (c >= t) & ((c > t) | (F.col(key) > F.lit(cursor.id)))


def at_or_before_cursor(cursor: Cursor, ts: str = "updated_at", key: str = "id") -> Column:
    """Rows with a non-null time at or before the cursor (the complement of ``after_cursor``)."""
    t = time_literal(cursor.updated_at)
    c = F.col(ts)
    if cursor.id is None:
        return c.isNotNull() & (c <= t)
    return c.isNotNull() & (c <= t) & ((c < t) | (F.col(key) <= F.lit(cursor.id)))


def scan_changed(df: DataFrame, cursor: Cursor, ts: str = "updated_at", key: str = "id") -> DataFrame:
    """Roots changed since ``cursor``; null timestamps never match."""
    return df.where(after_cursor(cursor, ts, key))


def next_page(df: DataFrame, cursor: Cursor, n: int, ts: str = "updated_at", key: str = "id") -> DataFrame:
    """The ``n`` oldest changed roots, ranked 1..n (a distributed top-k, then a bounded window)."""
    page = scan_changed(df, cursor, ts, key).orderBy(F.col(ts), F.col(key)).limit(n)
    return page.withColumn("rank", F.row_number().over(Window.orderBy(F.col(ts), F.col(key))))


def advance_cursor(batch: DataFrame, previous: Cursor, ts: str = "updated_at", key: str = "id") -> Cursor:
    """The greatest (time, id) of the extracted roots, or ``previous`` when there were none."""
    r = batch.agg(F.max(F.struct(F.col(ts).alias("t"), F.col(key).alias("k"))).alias("m")).collect()[0]["m"]
    if r is None:
        return previous
    return Cursor(r["t"], r["k"], "stored")


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str], rank_col: str = "rank",
                few_groups: bool = False) -> DataFrame:
    """1-based position of each row within its group in ``order_cols`` order.

    A window partitioned by the group would sort a whole group in one task,
    and one group may hold most rows.  Instead the rows are range-partitioned
    on (group, order) so a large group spreads over many tasks, each task
    numbers its rows locally, and a small table of per-(task, group) counts
    supplies the offsets.  The numbered table is stored first, so the task
    assignment is fixed even if a task is retried.  With ``few_groups`` the
    offsets are broadcast and the rows stay where they are.
    """
    keys = [*group_cols, *order_cols]
    sorted_df = df.repartitionByRange(*[F.col(c) for c in keys]).sortWithinPartitions(*keys)
    numbered = staged(sorted_df.withColumn("__part", F.spark_partition_id()).withColumn("__idx", F.monotonically_increasing_id()), "ranked")
    runs = numbered.groupBy("__part", *group_cols).agg(F.min("__idx").alias("__start"),
                                                       F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group_cols).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    runs = F.broadcast(runs) if few_groups or not group_cols else runs
    j = numbered.join(runs.withColumnsRenamed({c: f"__g_{c}" for c in ["__part", *group_cols]}),
                      [numbered["__part"] == F.col("__g___part")] +
                      [numbered[c].eqNullSafe(F.col(f"__g_{c}")) for c in group_cols], "inner")
    out = j.withColumn(rank_col, (F.col("__offset") + F.col("__idx") - F.col("__start") + 1).cast("int"))
    return out.drop("__part", "__idx", "__start", "__n", "__offset", *[f"__g_{c}" for c in ["__part", *group_cols]])


def running_sum(df: DataFrame, order_cols: list[str], weight: str, out: str, index_out: str | None = None) -> DataFrame:
    """Add the running sum of ``weight`` in ``order_cols`` order (and, optionally, the 1-based row index).

    The rows are range-partitioned and checkpointed; each task sums its own
    range, and a table with one total per task (a few hundred rows at most)
    supplies the offsets, broadcast back to every task.  No step sorts the
    whole table in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    s = df.repartitionByRange(*[F.col(c) for c in order_cols]).sortWithinPartitions(*order_cols)
    s = s.withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    w = Window.partitionBy("__part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = s.withColumn("__lsum", F.sum(weight).over(w)).withColumn("__lidx", F.count(F.lit(1)).over(w))
    totals = s.groupBy("__part").agg(F.sum(weight).alias("__t"), F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("__part").alias("__p"),
                            F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__osum"),
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__oidx"))
    j = local.join(F.broadcast(offsets), local["__part"] == offsets["__p"], "inner")
    j = j.withColumn(out, F.col("__osum") + F.col("__lsum"))
    if index_out:
        j = j.withColumn(index_out, F.col("__oidx") + F.col("__lidx"))
    return j.drop("__part", "__p", "__lsum", "__lidx", "__osum", "__oidx")
