"""Scan the relational source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema.

    Declaring the schema keeps the plan stable when files differ in column
    order or carry extra columns, and lets Catalyst prune and push filters
    into the scan.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


# The uuid-shaped column by which a table is read in ranges; other tables are small.
RANGE_KEYS = {"filmwork": "id", "person": "id", "genre_filmwork": "filmwork_id", "person_filmwork": "filmwork_id",
              "filmwork_changes": "id"}


def key_ranges(key: str, ranges: int) -> list[str]:
    """SQL conditions that cut the values of a uuid-shaped key into equal ranges; each row, null keys too, meets exactly one."""
    cuts = [f"{k * 16**4 // ranges:04x}0000-0000-0000-0000-000000000000" for k in range(1, ranges)]
    if not cuts:
        return ["1 = 1"]
    inner = [f"{key} >= '{low}' and {key} < '{high}'" for low, high in zip(cuts, cuts[1:])]
    return [f"{key} < '{cuts[0]}' or {key} is null", *inner, f"{key} >= '{cuts[-1]}'"]


def scan_table(spark: SparkSession, source: str | dict, table: str) -> DataFrame:
    """Read ``table`` from a source, which is a folder of Parquet tables or a description:

    * ``{"format": "parquet", "root": ...}``: such a folder;
    * ``{"format": "jdbc", "url": ..., "properties": {...}, "ranges": 16}``: a database, read by
      as many tasks as there are ranges; cursor filters are pushed into it.

    Either may have ``"tables"``, which gives single tables a source of their own.
    """
    if isinstance(source, str):
        return read_table(spark, source, table)
    if table in source.get("tables", {}):
        return scan_table(spark, source["tables"][table], table)
    if source["format"] == "parquet":
        return read_table(spark, source["root"], table)
    if source["format"] != "jdbc":
        raise ValueError(f"unknown source format {source['format']!r}")
    properties = {"preferTimestampNTZ": "true", **source.get("properties", {})}
    ranges = key_ranges(RANGE_KEYS[table], source.get("ranges", 16)) if table in RANGE_KEYS else ["1 = 1"]
    rows = spark.read.jdbc(source["url"], source.get("schema", "content") + "." + table, predicates=ranges, properties=properties)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMAS[table].fields])


class Catalog:
    """The film catalog's source tables (see ``scan_table``), read lazily."""

    def __init__(self, spark: SparkSession, source: str | dict):
        self.spark = spark
        self.source = source

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return scan_table(self.spark, self.source, name)
        raise AttributeError(name)
