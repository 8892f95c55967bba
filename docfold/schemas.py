"""Declared schemas of the source tables and of the three search documents.

Each document schema is written once, as a ``StructType`` whose field metadata
records whether the field is required and how the search index treats it
(``text``, ``keyword``, ``float`` or ``nested``).  Validation, strict-mapping
checks, exports and index tables all read these declarations.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
STR = T.StringType()
DBL = T.DoubleType()


def field(name: str, dtype: T.DataType, required: bool = False, kind: str | None = None) -> T.StructField:
    meta = {"required": required}
    if kind:
        meta["kind"] = kind
    return T.StructField(name, dtype, True, meta)


# ---- source tables -------------------------------------------------------

FILMWORK = T.StructType([
    T.StructField("id", STR), T.StructField("title", STR), T.StructField("description", STR),
    T.StructField("rating", DBL), T.StructField("created_at", TS), T.StructField("updated_at", TS),
])
GENRE = T.StructType([
    T.StructField("id", STR), T.StructField("name", STR), T.StructField("description", STR),
    T.StructField("created_at", TS), T.StructField("updated_at", TS),
])
PERSON = T.StructType([
    T.StructField("id", STR), T.StructField("full_name", STR),
    T.StructField("created_at", TS), T.StructField("updated_at", TS),
])
GENRE_FILMWORK = T.StructType([
    T.StructField("genre_id", STR), T.StructField("filmwork_id", STR), T.StructField("created_at", TS),
])
PERSON_FILMWORK = T.StructType([
    T.StructField("person_id", STR), T.StructField("filmwork_id", STR), T.StructField("role", STR),
    T.StructField("created_at", TS),
])
SYNC_CURSORS = T.StructType([
    T.StructField("pipeline", STR), T.StructField("updated_at", TS), T.StructField("id", STR),
    T.StructField("saved_at", TS),
])
FILMWORK_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("id", STR), T.StructField("title", STR),
    T.StructField("description", STR), T.StructField("rating", DBL), T.StructField("updated_at", TS),
    T.StructField("arrived_at", TS), T.StructField("source_file", STR),
])
DOCUMENT_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("index_name", STR), T.StructField("doc_id", STR),
    T.StructField("body", STR), T.StructField("received_at", TS),
])
DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", STR), T.StructField("lang", STR),
    T.StructField("source", STR), T.StructField("n_chars", T.LongType()),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "filmwork": FILMWORK,
    "genre": GENRE,
    "person": PERSON,
    "genre_filmwork": GENRE_FILMWORK,
    "person_filmwork": PERSON_FILMWORK,
    "sync_cursors": SYNC_CURSORS,
    "filmwork_changes": FILMWORK_CHANGES,
    "document_feed": DOCUMENT_FEED,
    "documents": DOCUMENTS,
}

# ---- documents -------------------------------------------------------------

CREDIT = T.StructType([field("id", STR, True, "keyword"), field("name", STR, True, "text")])

MOVIE = T.StructType([
    field("id", STR, True, "keyword"),
    field("imdb_rating", DBL, True, "float"),
    field("genre", T.ArrayType(STR), True, "keyword"),
    field("title", STR, True, "text+raw"),
    field("description", STR, False, "text"),
    field("director", STR, False, "text"),
    field("actors_names", T.ArrayType(STR), False, "text"),
    field("writers_names", T.ArrayType(STR), False, "text"),
    field("actors", T.ArrayType(CREDIT), False, "nested"),
    field("writers", T.ArrayType(CREDIT), False, "nested"),
])

GENRE_FILM = T.StructType([
    field("id", STR, True, "keyword"),
    field("title", STR, True, "text"),
    # The rating of an embedded film may be null: a film without a rating
    # must not reject the whole genre document.
    field("imdb_rating", DBL, False, "float"),
])

GENRE_DOC = T.StructType([
    field("id", STR, True, "keyword"),
    field("name", STR, True, "text"),
    field("description", STR, False, "keyword"),
    field("film_ids", T.ArrayType(GENRE_FILM), False, "nested"),
])

PERSON_FILM = T.StructType([
    field("id", STR, True, "keyword"),
    field("title", STR, True, "text"),
    field("imdb_rating", DBL, False, "float"),
    field("role", STR, True, "keyword"),
])

PERSON_DOC = T.StructType([
    field("id", STR, True, "keyword"),
    field("fullname", STR, True, "text"),
    field("film_ids", T.ArrayType(PERSON_FILM), False, "nested"),
])

DOCUMENT_SCHEMAS: dict[str, T.StructType] = {"movies": MOVIE, "genre": GENRE_DOC, "person": PERSON_DOC}

REJECTS = T.StructType([
    T.StructField("pipeline", STR), T.StructField("id", STR),
    T.StructField("errors", T.ArrayType(STR)), T.StructField("document", STR),
])


def is_required(f: T.StructField) -> bool:
    return bool(f.metadata.get("required", False))


def element_struct(f: T.StructField) -> T.StructType | None:
    """The struct type of an array-of-struct field, else None."""
    if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
        return f.dataType.elementType
    return None


def without_lists(schema: T.StructType) -> T.StructType:
    """The fields of a document that hold a single value."""
    return T.StructType([f for f in schema.fields if not isinstance(f.dataType, T.ArrayType)])
