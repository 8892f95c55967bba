"""Load search documents pushed as JSON: conform, check strictly, quarantine, upsert.

Each message body is parsed once into a ``VARIANT``; every field is then
read from it with ``try_variant_get`` and its JSON type from
``schema_of_variant``, so a wrong type is detected instead of silently
coerced.  Conversion rules:

* a string field takes a JSON string (a JSON number is accepted as its text);
* a number field takes a JSON number, or a string that reads as a decimal
  number (``"7.5"``); anything else is a failure;
* a list field takes a JSON array whose items convert; list-of-object items
  must be objects, and their own fields convert by the same rules.

A non-null value that fails becomes null and adds ``bad_type:PATH`` to
``cast_errors``.  Keys are matched case-sensitively; unknown keys are
dropped by conforming and reported by the strict check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import schemas
from docfold.operators.validate import missing_rules
from docfold.sources.tables import Catalog

INDEXES = ("movies", "genre", "person")
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _empty() -> Column:
    return F.array().cast("array<string>")


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Distinct messages with their body parsed: adds ``v`` (variant), ``is_object`` and ``too_large``.

    A variant holds a bounded number of bytes, so an object can be too large for one.
    """
    # A repeated key in an object is legal JSON: the last value counts.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    d = feed.dropDuplicates(["feed_id"])
    v = F.try_parse_json(F.col("body"))
    return d.withColumn("v", v).withColumns({
        "is_object": F.coalesce(F.schema_of_variant(F.col("v")).startswith("OBJECT"), F.lit(False)),
        "too_large": F.when(F.col("v").isNull(), F.json_object_keys("body").isNotNull()).otherwise(F.lit(False))})


def _jtype(x: Column) -> Column:
    return F.schema_of_variant(x)


def _is_null(x: Column) -> Column:
    return x.isNull() | (_jtype(x) == "VOID")


def _string(x: Column) -> tuple[Column, Column]:
    """(value, failed) for a string field."""
    t = _jtype(x)
    ok = (t == "STRING") | t.rlike(_NUMERIC)
    return F.when(ok, F.try_variant_get(x, "$", "string")), ~_is_null(x) & ~ok


def _number(x: Column) -> tuple[Column, Column]:
    t = _jtype(x)
    s = F.try_variant_get(x, "$", "string")
    val = (F.when(t.rlike(_NUMERIC), F.try_variant_get(x, "$", "double"))
           .when((t == "STRING") & s.rlike(_DECIMAL_TEXT), F.trim(s).try_cast("double")))
    return val, ~_is_null(x) & val.isNull()


def _convert(x: Column, dtype: T.DataType) -> tuple[Column, Column]:
    if isinstance(dtype, T.StringType):
        return _string(x)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _number(x)
    raise TypeError(dtype)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _inner_failed(g: T.StructField):
    return lambda e: ~_is_null(e) & _convert(_field(e, g.name), g.dataType)[1]


def _item_builder(inner: T.StructType):
    def build(e: Column) -> Column:
        return F.when(~_is_null(e), F.struct(
            *[_convert(_field(e, g.name), g.dataType)[0].alias(g.name) for g in inner.fields]))
    return build


def _prefixed(prefix: str):
    return lambda k: F.concat(F.lit(prefix), k)


def conform_exprs(schema: T.StructType, v: str = "v") -> tuple[list[Column], Column]:
    """The conformed fields of ``schema`` read from variant column ``v``, and their ``cast_errors``."""
    cols, errs = [], []
    for f in schema.fields:
        x = _field(F.col(v), f.name)
        inner = schemas.element_struct(f)
        if isinstance(f.dataType, T.ArrayType):
            items = F.try_variant_get(x, "$", "array<variant>")
            is_array = _jtype(x).startswith("ARRAY")
            if inner is None:
                item_ok = F.forall(items, lambda e: _is_null(e) | _string(e)[1].eqNullSafe(F.lit(False)))
                ok = is_array & item_ok
                cols.append(F.when(ok, F.transform(items, lambda e: _string(e)[0])).alias(f.name))
                errs.append(F.when(~_is_null(x) & ~ok, F.lit(f"bad_type:{f.name}")))
            else:
                item_ok = F.forall(items, lambda e: _is_null(e) | _jtype(e).startswith("OBJECT"))
                ok = is_array & item_ok
                cols.append(F.when(ok, F.transform(items, _item_builder(inner))).alias(f.name))
                errs.append(F.when(~_is_null(x) & ~ok, F.lit(f"bad_type:{f.name}")))
                for g in inner.fields:
                    bad_inner = F.exists(items, _inner_failed(g))
                    errs.append(F.when(ok & F.coalesce(bad_inner, F.lit(False)), F.lit(f"bad_type:{f.name}.{g.name}")))
        else:
            val, bad = _convert(x, f.dataType)
            cols.append(val.alias(f.name))
            errs.append(F.when(bad, F.lit(f"bad_type:{f.name}")))
    return cols, F.array_sort(F.array_distinct(F.array_compact(F.array(*errs))))


def conform_json(df: DataFrame, schema: T.StructType, v: str = "v") -> DataFrame:
    """Add the conformed document fields of ``schema`` and ``cast_errors`` from variant column ``v``."""
    cols, cast_errors = conform_exprs(schema, v)
    return df.select("*", *cols, cast_errors.alias("cast_errors"))


def undeclared_fields(schema: T.StructType, v: str = "v") -> Column:
    """Sorted paths of keys the index does not declare, top-level and inside lists of objects."""
    top = F.map_keys(F.try_variant_get(F.col(v), "$", "map<string,variant>"))
    declared = [f.name for f in schema.fields]
    parts = [F.coalesce(F.array_except(top, F.array(*[F.lit(n) for n in declared])), _empty())]
    for f in schema.fields:
        inner = schemas.element_struct(f)
        if inner is None:
            continue
        items = F.try_variant_get(_field(F.col(v), f.name), "$", "array<variant>")
        keys = F.flatten(F.transform(items, lambda e: F.coalesce(
            F.map_keys(F.try_variant_get(e, "$", "map<string,variant>")), _empty())))
        extra = F.array_except(keys, F.array(*[F.lit(g.name) for g in inner.fields]))
        parts.append(F.coalesce(F.transform(extra, _prefixed(f.name + ".")), _empty()))
    return F.array_sort(F.array_distinct(F.concat(*parts)))


def _feed_of(spark: SparkSession, root: str) -> DataFrame:
    return parsed_feed(Catalog(spark, root).document_feed)


def conformed(parsed: DataFrame, index: str) -> DataFrame:
    schema = schemas.DOCUMENT_SCHEMAS[index]
    rows = parsed.where((F.col("index_name") == index) & F.col("is_object"))
    return conform_json(rows, schema)


def _conform_query(spark: SparkSession, root: str, index: str) -> DataFrame:
    schema = schemas.DOCUMENT_SCHEMAS[index]
    c = conformed(_feed_of(spark, root), index)
    return c.select("feed_id", "doc_id", "received_at", *[f.name for f in schema.fields], "cast_errors")


def feed_movies_conform(spark: SparkSession, root: str) -> DataFrame:
    """Pushed movie documents coerced to the movie schema, with conversion failures noted."""
    return _conform_query(spark, root, "movies")


def feed_genres_conform(spark: SparkSession, root: str) -> DataFrame:
    return _conform_query(spark, root, "genre")


def feed_persons_conform(spark: SparkSession, root: str) -> DataFrame:
    return _conform_query(spark, root, "person")


def feed_strict_violations(spark: SparkSession, root: str) -> DataFrame:
    """Pushed documents holding fields their index does not declare."""
    p = _feed_of(spark, root).where(F.col("is_object"))
    parts = []
    for index in INDEXES:
        rows = p.where(F.col("index_name") == index)
        parts.append(rows.select("feed_id", "index_name",
                                 undeclared_fields(schemas.DOCUMENT_SCHEMAS[index]).alias("fields")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.size("fields") > 0)


def checked_feed(parsed: DataFrame) -> DataFrame:
    """Every distinct message with its ``errors`` and, for known indices, its conformed ``document`` and id.

    One pass over the parsed messages: each message is conformed only for
    its own index (a tagged struct column per index, null for the others),
    and a second projection derives the error codes and the document JSON
    from that struct, so the body is parsed once and no branch is repeated.
    """
    obj = F.col("is_object")
    tagged = []
    for index in INDEXES:
        schema = schemas.DOCUMENT_SCHEMAS[index]
        cols, cast_errors = conform_exprs(schema)
        here = (F.col("index_name") == index) & obj
        tagged.append(F.when(here, F.struct(*cols, cast_errors.alias("cast_errors"),
                                            undeclared_fields(schema).alias("unknown"))).alias(f"__c_{index}"))
    body_id = F.when(obj, _string(_field(F.col("v"), "id"))[0]).alias("__body_id")
    step = parsed.select("feed_id", "index_name", "doc_id", "received_at", obj, "too_large", body_id, *tagged)
    mismatch = F.col("doc_id").isNull() | (F.col("__body_id").isNotNull() & (F.col("__body_id") != F.col("doc_id")))
    id_code = F.array_compact(F.array(F.when(mismatch, F.lit("id_mismatch"))))
    errors = F.when(F.col("too_large"), F.array(F.lit("too_large"))).when(~obj, F.array(F.lit("bad_json")))
    document = F.lit(None).cast("string")
    doc_id = F.col("__body_id")
    for index in INDEXES:
        schema = schemas.DOCUMENT_SCHEMAS[index]
        c = F.col(f"__c_{index}")
        unknown = F.transform(c["unknown"], _prefixed("unknown_field:"))
        missing = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in missing_rules(schema, c)]))
        codes = F.array_sort(F.array_distinct(F.concat(unknown, c["cast_errors"], missing, id_code)))
        here = F.col("index_name") == index
        errors = errors.when(here, codes)
        document = F.when(here, F.to_json(F.struct(*[c[f.name].alias(f.name) for f in schema.fields]),
                                          {"ignoreNullFields": "false"})).otherwise(document)
        doc_id = F.when(here, c["id"]).otherwise(doc_id)
    errors = errors.otherwise(F.array_sort(F.concat(F.array(F.lit("unknown_index")), id_code)))
    # Emitted through a generator so that a filter on the result (valid or rejected) is not pushed below
    # this projection, which would inline the conformed structs into the filter many times over.
    result = F.struct(doc_id.alias("body_id"), errors.alias("errors"), document.alias("document"))
    out = step.select("feed_id", "index_name", "doc_id", "received_at", F.explode(F.array(result)).alias("__r"))
    return out.select("feed_id", "index_name", "doc_id", "received_at", "__r.body_id", "__r.errors", "__r.document")


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: every pushed message that cannot be loaded, with all reasons."""
    c = checked_feed(_feed_of(spark, root))
    return c.where(F.size("errors") > 0).select("feed_id", "index_name", "errors")


def newest_valid(checked: DataFrame) -> DataFrame:
    """Per index and document id, the newest valid message (greatest received_at, then feed_id)."""
    ok = checked.where(F.size("errors") == 0)
    best = ok.groupBy("index_name", F.col("body_id").alias("id")).agg(
        F.max(F.struct("received_at", "feed_id", "document")).alias("b"))
    return best.select("index_name", "id", F.col("b.feed_id").alias("feed_id"),
                       F.col("b.received_at").alias("received_at"), F.col("b.document").alias("document"))


def feed_documents_load(spark: SparkSession, root: str) -> DataFrame:
    """The three index tables after loading the feed, newest valid message per document."""
    return newest_valid(checked_feed(_feed_of(spark, root)))
