"""The versions of every film, from its current row and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.operators.cursor import rank_within
from docfold.session import work_dir
from docfold.sources.store import KeyedTable
from docfold.sources.tables import Catalog

FIELDS = ["description", "rating", "title"]


def film_versions(films: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per film and version time, numbered from the oldest, with the period in which it held and what it changed.

    Where versions share a time, a change beats the film row and a greater change id a
    smaller one.  A version without a time is the oldest.  Versions are numbered over ranges and joined
    with their neighbours by number, so a film with very many changes is spread over tasks.
    """
    row = films.select("id", "updated_at", F.lit(False).alias("from_change"), F.lit(None).cast("bigint").alias("change_id"), *FIELDS)
    both = row.unionByName(changes.dropDuplicates(["change_id"]).select(
        "id", "updated_at", F.lit(True).alias("from_change"), "change_id", *FIELDS))
    best = both.groupBy("id", "updated_at").agg(F.max(F.struct("from_change", "change_id", *FIELDS)).alias("b"))
    versions = rank_within(best.select("id", "updated_at", "b.change_id", *[f"b.{f}" for f in FIELDS]), ["id"], ["updated_at"], "version")
    before = versions.select("id", (F.col("version") + 1).alias("version"), F.struct(*FIELDS).alias("before"))
    after = versions.select("id", (F.col("version") - 1).alias("version"), F.col("updated_at").alias("valid_to"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"before.{f}")), F.lit(f)) for f in FIELDS]))
    return versions.join(before, ["id", "version"], "left").join(after, ["id", "version"], "left").select(
        "id", "version", "title", "description", "rating", "change_id", F.col("updated_at").alias("valid_from"), "valid_to",
        F.when(F.col("version") > 1, changed).alias("changed"))


def film_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history table and return it; the same changes always give the same rows."""
    c = Catalog(spark, root)
    table = KeyedTable(spark, f"{work_dir(spark, 'film-history')}/versions", ["id", "version"])
    table.commit(film_versions(c.filmwork, c.filmwork_changes))
    return table.read()
