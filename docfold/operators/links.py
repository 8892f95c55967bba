"""Joins between roots, link tables and entities.

Link tables are many-to-many bridges with no key.  A link counts only when
both of its ends exist, so links are resolved with inner joins, while roots
are kept whole with left joins and receive null when nothing matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_role(links: DataFrame, role: str | list[str], col: str = "role") -> DataFrame:
    """Keep links whose role equals one of ``role`` exactly (case and spaces matter)."""
    roles = [role] if isinstance(role, str) else list(role)
    return links.where(F.col(col).isin(roles))


def resolve_links(links: DataFrame, dim: DataFrame, fk: str, pk: str = "id", split_hot: int | None = None) -> DataFrame:
    """Inner join of links to the entity they point at; dangling links vanish.

    The entity's columns keep their names, except its key which is dropped in
    favour of the link's foreign key.  With ``split_hot=K``, keys that hold
    more than 1/K of all links (so at most K keys) are joined separately: the
    entity rows of those keys, at most K rows since entity keys are unique,
    are broadcast, and only the remaining links take the shuffle join.  One
    entity holding a third of all links then never lands in a single join
    task.
    """
    d = dim.withColumnRenamed(pk, "__pk")
    if not split_hot:
        return links.join(d, links[fk] == d["__pk"], "inner").drop("__pk")
    hot = hot_keys(links, fk, split_hot)
    if not hot:
        return links.join(d, links[fk] == d["__pk"], "inner").drop("__pk")
    spark = links.sparkSession
    keys = spark.createDataFrame([(k,) for k in hot], T.StructType([T.StructField("__hk", links.schema[fk].dataType)]))
    hot_links = links.join(F.broadcast(keys), links[fk] == F.col("__hk"), "left_semi")
    cold_links = links.join(F.broadcast(keys), links[fk] == F.col("__hk"), "left_anti")
    hot_dim = d.join(F.broadcast(keys), d["__pk"] == F.col("__hk"), "left_semi")
    hot_part = hot_links.join(F.broadcast(hot_dim), hot_links[fk] == hot_dim["__pk"], "inner").drop("__pk")
    cold_part = cold_links.join(d, cold_links[fk] == d["__pk"], "inner").drop("__pk")
    return hot_part.unionByName(cold_part)


def hot_keys(df: DataFrame, key: str, k: int) -> list:
    """Values of ``key`` holding more than 1/k of the rows of ``df``: at most k values.

    Two aggregations run (a count, and a count per key with map-side
    combining); only the qualifying keys, never more than k, reach the driver.
    """
    total = df.count()
    if total == 0:
        return []
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    rows = counts.where(F.col("__n") * F.lit(k) > F.lit(total)).select(key).limit(k).collect()
    return [r[0] for r in rows]


def restrict_to(links: DataFrame, roots: DataFrame, fk: str, pk: str = "id") -> DataFrame:
    """Keep only links whose ``fk`` names an existing root (a left semi join).

    Applied before aggregating children it keeps an incremental build from
    folding the children of roots that did not change.
    """
    r = roots.select(F.col(pk).alias("__pk"))
    return links.join(r, links[fk] == r["__pk"], "left_semi")


def attach_aggregate(root: DataFrame, agg: DataFrame, key: str = "id", agg_key: str = "filmwork_id") -> DataFrame:
    """Left join of roots to one row of aggregated children per root."""
    a = agg.withColumnRenamed(agg_key, "__k")
    return root.join(a, root[key] == a["__k"], "left").drop("__k")
