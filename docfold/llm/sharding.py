"""Deal documents over shards of equal row counts, keeping linked documents together.

Balanced label propagation: linked documents start on a line ordered by what
links them, which is cut into shards.  In every round each group of links
votes for the shard that holds most of it, and its other members ask to move
there.  Moves between two shards are granted in equal numbers both ways, plus
what the target has room for, so counts stay under the capacity.  Unlinked
documents then fill every shard to exactly its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.llm.rows import numbered, read_documents, saved, tag_rows, text_or_empty

HEAVY = 1000  # groups whose row goes to every task
STEPS = 4096  # hash steps in which starting places and moves are measured
ROUNDS = 6


def balanced_shards(nodes: DataFrame, shards: int = 8, rounds: int = ROUNDS) -> DataFrame:
    """``nodes(_row, link, ...)`` with ``shard`` and ``slot``.

    Rows with the same ``link`` are linked; a null link links nothing.  Shard
    sizes differ by one row at most; slots run from 0 in every shard without
    gaps.  Groups that fit are kept whole as far as the quotas allow; a group
    larger than a shard is spread over as few as possible.
    """
    total = nodes.count()
    share = [total // shards + (k < total % shards) for k in range(shards)]
    groups = nodes.where("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    linked = _with_groups(nodes.select("_row", "link"), groups).select("_row", "link")
    linked = saved(_start(linked, shards))
    for turn in range(rounds):
        moved = _round(linked, share, turn)
        if moved is None:
            break
        linked = moved
    placed = numbered(linked.select("_row", "shard"), "shard", "_row", "slot")
    settled = saved(placed.where(F.col("slot") < _pick(share, F.col("shard"))))
    loads = {r["shard"]: r["count"] for r in settled.groupBy("shard").count().collect()}
    waiting = nodes.select("_row").join(settled.select("_row"), "_row", "left_anti").withColumn("all", F.lit(0))
    place = numbered(waiting, "all", "_row", "place")
    first, filled = 0, F.lit(None).cast("struct<shard:int,slot:long>")
    for k in range(shards):
        free = share[k] - loads.get(k, 0)
        spot = F.struct(F.lit(k).alias("shard"), (F.col("place") - first + loads.get(k, 0)).cast("long").alias("slot"))
        filled = F.when((F.col("place") >= first) & (F.col("place") < first + free), spot).otherwise(filled)
        first += free
    others = place.select("_row", filled.alias("at")).select("_row", "at.*")
    return nodes.join(settled.select("_row", "shard", F.col("slot").cast("long")).unionByName(others), "_row")


def _pick(values: list[int], k: Column) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), k)


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` joined to the one row of their group in ``groups(link, members, ...)``.

    The rows of the ``HEAVY`` largest groups are matched where they are, so no task gets all of them.
    """
    largest = saved(groups.orderBy(F.desc("members"), "link").limit(HEAVY))
    others = rows.join(F.broadcast(largest.select("link")), "link", "left_anti").join(groups, "link")
    return rows.join(F.broadcast(largest), "link").unionByName(others)


def _start(linked: DataFrame, shards: int) -> DataFrame:
    """Lay groups on a line by their hash, large ones by row as well, and cut it into equal shards."""
    steps = linked.withColumn("step", F.pmod(F.xxhash64("link"), F.lit(STEPS))).withColumn(
        "part", F.pmod(F.xxhash64("_row"), F.lit(16)))
    sizes = steps.groupBy("step", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("step", "part").rowsBetween(Window.unboundedPreceding, -1)  # at most 16 * STEPS rows
    line = sizes.withColumn("from", F.coalesce(F.sum("n").over(before), F.lit(0)))
    whole = F.sum("n").over(Window.partitionBy())
    cuts = line.select("step", "part", F.least(F.floor((F.col("from") + F.col("n") / 2) * shards / whole), F.lit(shards - 1))
                       .cast("int").alias("shard"))
    return steps.join(F.broadcast(cuts), ["step", "part"]).select("_row", "link", "shard")


def _round(linked: DataFrame, share: list[int], turn: int) -> DataFrame | None:
    """One round of votes and moves, or None when nobody may move any more."""
    votes = linked.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    choice = votes.groupBy("link").agg(F.max(F.struct("n", (-F.col("shard")).alias("s"))).alias("best"), F.count(F.lit(1)).alias("parts"),
                                       F.sum("n").alias("members"))
    split = saved(choice.where("parts > 1").select("link", "members", (-F.col("best.s")).alias("target")))
    step = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(STEPS)).cast("int")  # groups move whole where they can
    wishes = _with_groups(linked, split).where("shard <> target").select("_row", "shard", "target", step.alias("step"))
    asked = wishes.groupBy("shard", "target", "step").agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.partitionBy("shard", "target").orderBy("step"))
    asked = saved(asked.withColumn("upto", running))
    wanted = {(r[0], r[1]): r[2] for r in asked.groupBy("shard", "target").agg(F.max("upto")).collect()}
    loads = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    room = {k: max(0, n - loads.get(k, 0)) for k, n in enumerate(share)}
    quota = {}
    for (a, b), n in sorted(wanted.items()):
        quota[a, b] = min(n, wanted.get((b, a), 0))
        extra = min(n - quota[a, b], room[b])
        quota[a, b] += extra
        room[b] -= extra
    if not any(quota.values()):
        return None
    spark = linked.sparkSession
    allowed = spark.createDataFrame([(a, b, n) for (a, b), n in quota.items()], "shard int, target int, quota long")
    granted = asked.join(F.broadcast(allowed), ["shard", "target"]).where("upto <= quota").select("shard", "target", "step")
    moves = wishes.join(F.broadcast(granted), ["shard", "target", "step"]).select("_row", F.col("target").alias("new"))
    return saved(linked.join(moves, "_row", "left").select("_row", "link", F.coalesce("new", "shard").alias("shard")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard of eight and its slot there; documents of equal text are linked."""
    text = text_or_empty("text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    nodes = saved(tag_rows(read_documents(spark, root)).select(
        "_row", "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link")))
    return balanced_shards(nodes).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                         F.lit(None).cast("int").alias("grown_shard"))
