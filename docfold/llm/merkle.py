"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves, in order of their id within a group such as their source.
Runs of ``FAN_OUT`` neighbours are hashed into a parent, level by level, until
one node of the group is left; these nodes are then joined in the same way, in
order of their group, up to the root.  On every level, lag and lead columns at
fixed offsets bring a node its siblings, and the first child of each run hashes
the parent.  A row is checked by hashing it again and folding the digest with
the siblings on its way up: no other row has to be read.

A group may hold most rows, so no step handles a group as a whole: places come
from sums over ranges of rows, and a run is the largest unit of work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.llm.rows import running_totals, saved, stored, tag_rows

FAN_OUT = 16
PATH = "array<struct<left:string,right:string>>"  # digests of the siblings on both sides, from the bottom up


def row_digest(*columns: str) -> Column:
    """SHA-256 over values that each carry their length in bytes, so that they cannot run into each other; null is ``-``."""
    def framed(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(framed, columns)), 256)


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its siblings."""
    return F.aggregate(path, digest, lambda low, x: F.sha2(F.concat(x["left"], low, x["right"]), 256))


@dataclass(frozen=True)
class Manifest:
    """The stored tree of a dataset; ``root`` is null for one without rows."""

    columns: tuple[str, ...]  # what a row's digest covers, its id first
    leaves: DataFrame  # id, digest and place of every row
    above: DataFrame | None  # their parents, with their siblings up to the root
    groups: DataFrame  # the last node of every group, likewise
    root: str | None

    def rows(self) -> DataFrame:
        """Rows ``(id, leaf, subroot, path)``: digests of the row and its group, and the row's siblings up to the root."""
        return _paths(self.leaves, self.above, self.groups).select("id", F.col("digest").alias("leaf"), "subroot", "path")

    def check(self, copy: DataFrame) -> DataFrame:
        """Every row of the manifest, compared with ``copy``.

        Adds ``folded_root``, the root that follows from the copy's row of the same
        id, and ``verified``, whether it is the manifest's.  A row that the
        copy lacks has a null root and is not verified; rows that only the copy has
        are left out.  Null ids match each other.  Where an id is repeated, a row is
        compared with an equal one if there is any, else with that of the smallest digest.
        """
        held = saved(copy.select(F.col(self.columns[0]).alias("_id"), row_digest(*self.columns).alias("_leaf")))
        equal = held.distinct().withColumn("_equal", F.lit(True))
        other = held.groupBy(F.col("_id").alias("_other_id")).agg(F.min("_leaf").alias("_other"))
        # Siblings come last: they are many times as long as a row's own digest.
        leaves = self.leaves.join(equal, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_leaf")), "left")
        leaves = leaves.join(other, F.col("id").eqNullSafe(F.col("_other_id")), "left").withColumn(
            "now", F.when(F.col("_equal"), F.col("digest")).otherwise(F.col("_other"))).select(*self.leaves.columns, "now")
        rows = _paths(leaves, self.above, self.groups)
        return rows.select("id", F.col("digest").alias("leaf"), "subroot", "path", folded(F.col("now"), F.col("path")).alias("folded_root")).withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.lit(self.root), F.lit(False)))


def build_manifest(docs: DataFrame, columns: list[str], group_col: str) -> Manifest:
    """The manifest of ``docs``, a stored table, over the values of ``columns``, of which the first is the id.

    Leaves ascend by id, null first; rows that share an id ascend by digest.
    Groups ascend by the bytes of their name, null first.  Other columns than
    those named are not covered.
    """
    # The sign in front tells null from any name, and sorts before names.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    leaves = saved(tag_rows(docs.select(*dict.fromkeys([*columns, group_col])), "_mark").select(
        F.col(columns[0]).alias("id"), group.alias("group"), row_digest(*columns).alias("digest"), "_mark"))
    levels = _climb(_placed(leaves, "group", ["id", "digest", "_mark"]).drop("_mark"))
    tops = levels[0].where("size = 1").select("group", "digest")
    for nodes in levels[1:]:
        tops = tops.unionByName(nodes.where("size = 1").select("group", "digest"))
    tops = _climb(_placed(tops.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest"), "group", ["name"]))
    root = tops[-1].where("size = 1").first()
    end = docs.sparkSession.createDataFrame([("", "", [])], f"group string, subroot string, path {PATH}")
    groups = stored(_paths(tops[0], _upper_paths(tops, end), end).select(
        F.col("name").alias("group"), F.col("digest").alias("subroot"), "path"), "manifest-groups")
    return Manifest(tuple(columns), levels[0], _upper_paths(levels, groups), groups, root and root["digest"])


def _placed(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Nodes with their place in the group, from 0, and the group's size."""
    return stored(running_totals(nodes, group, order, F.lit(1)).withColumnsRenamed({"before": "place", "total": "size"}), "manifest-nodes")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with ``run``, their parent's place, and the joined digests of the siblings to their ``left`` and ``right``."""
    nodes = nodes.withColumns({"run": F.expr(f"place div {FAN_OUT}"), "slot": F.col("place") % FAN_OUT})
    length = F.least(F.lit(FAN_OUT), F.col("size") - F.col("run") * FAN_OUT)
    run = Window.partitionBy("group", "run").orderBy("slot")
    left = [F.when(F.col("slot") >= k, F.lag("digest", k).over(run)) for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(F.col("slot") + k < length, F.lead("digest", k).over(run)) for k in range(1, FAN_OUT)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """All levels from ``nodes(group, place, size, digest)`` up to the last group's only node."""
    levels, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        first = _with_siblings(levels[-1].where("size > 1")).where("slot = 0")
        levels.append(stored(first.select(
            "group", F.col("run").alias("place"), F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest")), "manifest-nodes"))
        largest = -(-largest // FAN_OUT)
    return levels


def _upper_paths(levels: list[DataFrame], ends: DataFrame) -> DataFrame | None:
    """The nodes of the second level with their paths, if there is one."""
    above = None
    for nodes in reversed(levels[1:]):
        above = stored(_paths(nodes, above, ends), "manifest-paths")
    return above


def _paths(nodes: DataFrame, above: DataFrame | None, ends: DataFrame) -> DataFrame:
    """The nodes of a level with their siblings all the way up.

    ``above`` holds the next level's paths, and ``ends(group, subroot, path)`` how the way goes on from
    each group's last node.
    """
    ends = ends.withColumnRenamed("group", "_group")
    last = nodes.where("size = 1").join(ends, F.col("group") == F.col("_group")).drop("_group")
    if above is None:
        return last
    up = above.select(F.col("group").alias("_group"), F.col("place").alias("_place"), "subroot", F.col("path").alias("_path"))
    inner = _with_siblings(nodes.where("size > 1")).join(up, (F.col("group") == F.col("_group")) & (F.col("run") == F.col("_place")))
    path = F.concat(F.array(F.struct("left", "right")), F.col("_path"))
    return last.unionByName(inner.withColumn("path", path).select(*last.columns))
