"""Column expressions used by the document builders and the legacy row format.

All are built-in Spark expressions, so they run inside whole-stage code
generation (or, for the higher-order array functions, in the JVM without
any Python round trip).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The legacy row format joins list items with a pipe; ``split`` takes a regex,
# so the pipe is written as a character class.
PIPE = "[|]"


def default_rating(c: Column) -> Column:
    """A missing film rating reads as 0.0 in movie documents."""
    return F.coalesce(c, F.lit(0.0))


def pack_pair(id_col: Column, name_col: Column) -> Column:
    """``id,name`` with a null part read as empty (``concat`` would give null)."""
    return F.concat_ws("", id_col, F.lit(","), name_col)


def split_list(c: Column) -> Column:
    """Split a pipe-joined string into its pieces, untrimmed, empty pieces kept."""
    return F.split(c, PIPE, -1)


def unpack_pairs(c: Column) -> Column:
    """Turn ``id,name|id,name`` into an array of ``struct(id, name)``.

    Each piece is cut at its commas: the first field is the id and the second
    the name, which is null when the piece holds no comma.  A name containing
    a comma is therefore truncated, as in the legacy format.
    """
    def piece(x: Column) -> Column:
        parts = F.split(x, ",", -1)
        return F.struct(F.get(parts, 0).alias("id"), F.get(parts, 1).alias("name"))
    return F.transform(split_list(c), piece)


def null_if_empty(c: Column) -> Column:
    """An empty list becomes null, so documents never carry ``[]``."""
    return F.when(F.size(c) > 0, c)


def sorted_list(c: Column) -> Column:
    """Ascending, nulls first, strings by code point (Spark compares UTF-8 bytes)."""
    return F.sort_array(c, asc=True)


def reorder_struct(c: Column, names: list[str]) -> Column:
    """Rebuild every struct of an array with its fields in ``names`` order."""
    return F.transform(c, lambda x: F.struct(*[x[n].alias(n) for n in names]))
