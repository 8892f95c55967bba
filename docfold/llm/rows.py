"""Shared pieces: reading a text table, tagging its rows, numbering rows without gaps, and slicing Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.session import ensure_checkpoint_dir, work_dir

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"
NUMBERING_BUCKETS = 1024
BROADCAST_ROWS = 1_000_000  # row marks, some tens of megabytes
ROW_MARK = "struct<file:bigint,place:bigint>"  # the type of what ``tag_rows`` adds


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def tag_rows(docs: DataFrame, tag: str = "_row") -> DataFrame:
    """Give every row a unique mark that any later read of the same stored table repeats.

    Rows can then be matched with decisions taken about them although ids may
    be null or repeated.  The mark is the row's file, as a hash of its path,
    and its place there, so it does not depend on how a scan is split.
    ``docs`` must be a stored Parquet table, columns chosen and rows filtered at most.
    """
    file = docs.metadataColumn("_metadata")
    return docs.withColumn(tag, F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("place")))


def row_list(rows: DataFrame) -> DataFrame:
    """The row marks ``rows(_row)``, written once and ready to be joined with a stored table.

    Up to ``BROADCAST_ROWS`` marks go to every task, so that the texts stay
    where they are; a longer list is joined by a shuffle.
    """
    rows = saved(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs``, a stored table, without the rows whose marks ``dropped(_row)`` lists."""
    tag = "_row"
    while tag in map(str.lower, docs.columns):
        tag += "_"
    return tag_rows(docs, tag).join(row_list(dropped.select(F.col("_row").alias(tag))), tag, "left_anti").drop(tag)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a compressed table in the shared checkpoint folder and read it from there."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, row: str, out: str, buckets: int = NUMBERING_BUCKETS) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an arbitrary but repeatable order.

    A group may hold most rows, so it is dealt over ``buckets`` hash buckets
    of ``row``.  Each bucket is numbered on its own and shifted by the size of
    those before it; that table has at most ``groups * buckets`` rows.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(row)), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select(F.col(group).alias("_g"), F.col("_bucket").alias("_b"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    inside = Window.partitionBy(group, "_bucket").orderBy(row)
    return (dealt.withColumn("_place", F.row_number().over(inside))
            .join(shifts, (F.col(group) == F.col("_g")) & (F.col("_bucket") == F.col("_b")))
            .withColumn(out, F.col("_shift") + F.col("_place") - 1)
            .drop("_bucket", "_g", "_b", "_n", "_shift", "_place"))


def running_totals(df: DataFrame, group: str, order: list[str], weight: Column) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over earlier rows of the group, and ``total``, the group's sum.

    ``order`` must tell all rows of a group apart.  A group may hold most rows:
    ranges of rows are summed on their own, and a table with one row for each
    range and group shifts them.  ``group`` must not be null.
    """
    placed = saved(df.withColumn("_weight", weight.cast("long")).repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()))
    upto = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_part", group).agg(F.sum("_weight").alias("_sum")).withColumns({
        "_shift": F.coalesce(F.sum("_sum").over(earlier), F.lit(0)), "total": F.sum("_sum").over(Window.partitionBy(group))})
    return (placed.withColumn("_upto", F.sum("_weight").over(upto)).join(ranges, ["_part", group])
            .withColumn("before", F.col("_shift") + F.col("_upto") - F.col("_weight"))
            .drop("_part", "_weight", "_upto", "_sum", "_shift"))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that Python holds few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
