"""Document validation as table splits.

Instead of checking one document at a time, every rule becomes a column
expression, the failed rules of a row are collected into an ``errors``
array, and the table is split on whether that array is empty.  Nothing is
dropped: every input row lands either in the valid table or in the rejects
table with its reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.schemas import element_struct, is_required


def _lacks(name: str):
    return lambda x: x.isNull() | x[name].isNull()


def missing_rules(schema: T.StructType, within: Column | None = None) -> list[tuple[str, Column]]:
    """(code, failed) pairs for the required fields of ``schema``.

    A required top-level field fails when null.  A required field inside an
    array of objects fails when any element lacks it (a null element lacks
    every field).  With ``within`` given, the fields are read from that
    struct column instead of top-level columns.
    """
    def col(name: str) -> Column:
        return F.col(name) if within is None else within[name]
    rules: list[tuple[str, Column]] = []
    for f in schema.fields:
        if is_required(f):
            rules.append((f"missing:{f.name}", col(f.name).isNull()))
        inner = element_struct(f)
        if inner is not None:
            for g in inner.fields:
                if is_required(g):
                    failed = F.coalesce(F.exists(col(f.name), _lacks(g.name)), F.lit(False))
                    rules.append((f"missing:{f.name}.{g.name}", failed))
    return rules


def error_codes(rules: list[tuple[str, Column]], extra: Column | None = None) -> Column:
    """Sorted, distinct codes of the failed rules, plus an optional array of extra codes."""
    arr = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules])) if rules \
        else F.array().cast("array<string>")
    if extra is not None:
        arr = F.concat(arr, F.coalesce(extra, F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(arr))


def document_json(schema: T.StructType) -> Column:
    """The document as JSON text with every declared field present, nulls written as null."""
    return F.to_json(F.struct(*[F.col(f.name) for f in schema.fields]), {"ignoreNullFields": "false"})


def with_errors(df: DataFrame, schema: T.StructType, extra: Column | None = None) -> DataFrame:
    return df.withColumn("errors", error_codes(missing_rules(schema), extra))


def validate_documents(df: DataFrame, schema: T.StructType, pipeline: str, key: str = "id",
                       extra: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (valid documents, rejects).

    Rejects have the columns ``pipeline, id, errors, document``, the document
    being the failed row as JSON text.  Both sides come from one tagged plan;
    a job that writes both should persist or stage the tagged table first.
    """
    tagged = with_errors(df, schema, extra)
    valid = tagged.where(F.size("errors") == 0).select(*[f.name for f in schema.fields])
    rejects = reject_rows(tagged, schema, pipeline, key)
    return valid, rejects


def reject_rows(tagged: DataFrame, schema: T.StructType, pipeline: str, key: str = "id") -> DataFrame:
    return tagged.where(F.size("errors") > 0).select(
        F.lit(pipeline).alias("pipeline"), F.col(key).alias("id"), "errors", document_json(schema).alias("document"))


def conform_documents(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast a typed table to ``schema``: declared fields only, in order, missing ones null.

    A non-null value whose cast fails becomes null and adds ``bad_type:NAME``
    to ``cast_errors``; so does a list in which an item fails.  In a list of
    objects only the failing field becomes null, and the code is
    ``bad_type:NAME.FIELD``.  Unknown columns are dropped.  JSON input is
    conformed field by field in ``docfold.plans.feed``.
    """
    cols, errs = [], []
    for f in schema.fields:
        have = df.schema[f.name].dataType if f.name in df.columns else None
        value, failed = (F.lit(None).cast(f.dataType), []) if have is None else _conformed(F.col(f.name), have, f)
        cols.append(value.alias(f.name))
        errs += [F.when(bad, F.lit(f"bad_type:{path}")) for path, bad in failed]
    cast_errors = F.array_sort(F.array_compact(F.array(*errs))) if errs else F.array().cast("array<string>")
    return df.select(*cols, cast_errors.alias("cast_errors"))


def _conformed(value: Column, have: T.DataType, f: T.StructField) -> tuple[Column, list[tuple[str, Column]]]:
    """The value as the type of ``f``, and per path that can fail whether it did."""
    if have.simpleString() == f.dataType.simpleString():
        return value, []
    if not isinstance(f.dataType, T.ArrayType):
        return value.try_cast(f.dataType), [(f.name, value.isNotNull() & value.try_cast(f.dataType).isNull())]
    if not isinstance(have, T.ArrayType) or isinstance(have.elementType, T.StructType) != isinstance(f.dataType.elementType, T.StructType):
        return F.lit(None).cast(f.dataType), [(f.name, value.isNotNull())]
    inner = element_struct(f)
    if inner is None:
        bad = F.coalesce(F.exists(value, _fails_as(f.dataType.elementType)), F.lit(False))
        return F.when(~bad, F.transform(value, lambda x: x.try_cast(f.dataType.elementType))), [(f.name, bad)]
    held = {g.name for g in have.elementType.fields}
    items = F.transform(value, lambda x: F.when(x.isNotNull(), F.struct(*[
        (x[g.name].try_cast(g.dataType) if g.name in held else F.lit(None).cast(g.dataType)).alias(g.name) for g in inner.fields])))
    return items, [(f"{f.name}.{g.name}", F.coalesce(F.exists(value, _fails_as(g.dataType, g.name)), F.lit(False)))
                   for g in inner.fields if g.name in held]


def _fails_as(dtype: T.DataType, name: str | None = None):
    def fails(x: Column) -> Column:
        x = x if name is None else x[name]
        return x.isNotNull() & x.try_cast(dtype).isNull()
    return fails
