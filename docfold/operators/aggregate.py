"""Per-root aggregation of children into sorted lists.

Lists are sorted (ascending, nulls first, strings by code point) so the
result does not depend on partitioning.  Distinct object lists first remove
repeated values with a shuffle on the whole value, which spreads even the
largest root over many tasks before its list is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.scalars import reorder_struct, sorted_list


def aggregate_names(df: DataFrame, keys: list[str], value: str, sep: str | None = None, out: str = "names") -> DataFrame:
    """Sorted non-null values per group, repeats kept; joined with ``sep`` when given."""
    names = sorted_list(F.collect_list(F.col(value)))
    if sep is not None:
        names = F.when(F.size(names) > 0, F.array_join(names, sep))
    return df.groupBy(*keys).agg(names.alias(out))


def aggregate_distinct_objects(df: DataFrame, keys: list[str], fields: list[str], out: str = "objects") -> DataFrame:
    """The distinct objects of ``fields`` per group, sorted by their fields in order."""
    distinct = df.select(*keys, *fields).distinct()
    return distinct.groupBy(*keys).agg(sorted_list(F.collect_list(F.struct(*fields))).alias(out))
