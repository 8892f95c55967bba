"""An example of a user-defined document kind.

A ``DocumentSpec`` names a root table, a function that builds documents for a
set of roots, the document schema (with ``required`` metadata), the index name,
the cursor pipeline key and a page size.  ``sync_documents`` then runs it like
the built-in kinds: build, conform to the schema, validate, upsert by id, set
rejects aside, and commit the cursor with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import schemas
from docfold.operators.links import attach_aggregate, resolve_links, restrict_to
from docfold.plans.sync import DocumentSpec, sync_documents
from docfold.session import work_dir
from docfold.sources.store import KeyedTable
from docfold.sources.tables import Catalog


# ---- an example kind: genre cards ---------------------------------------------------------

GENRE_CARD = T.StructType([
    schemas.field("id", schemas.STR, True, "keyword"),
    schemas.field("name", schemas.STR, True, "text"),
    schemas.field("films", T.LongType(), True),
    schemas.field("rated_films", T.LongType(), True),
    schemas.field("mean_rating", schemas.DBL, False, "float"),
    schemas.field("latest_film_update", schemas.TS, False),
])


def build_genre_cards(spark: SparkSession, source: str | dict, genres: DataFrame) -> DataFrame:
    """A compact card per genre: how many distinct films it holds, how many are rated, their mean rating
    and when its newest film last changed.

    Every figure is a partial aggregate, so a popular genre is summed
    map-side before the shuffle and no task holds a whole genre.
    """
    c = Catalog(spark, source)
    gl = restrict_to(c.genre_filmwork.select("genre_id", "filmwork_id").distinct(), genres, "genre_id")
    films = resolve_links(gl, c.filmwork.select("id", "rating", "updated_at"), "filmwork_id")
    stats = films.groupBy("genre_id").agg(F.count(F.lit(1)).alias("films"), F.count("rating").alias("rated_films"),
                                          F.avg("rating").alias("mean_rating"),
                                          F.max("updated_at").alias("latest_film_update"))
    docs = attach_aggregate(genres.select("id", "name"), stats, agg_key="genre_id")
    return docs.select("id", "name", F.coalesce("films", F.lit(0)).alias("films"),
                       F.coalesce("rated_films", F.lit(0)).alias("rated_films"), "mean_rating",
                       "latest_film_update")


GENRE_CARDS = DocumentSpec(index="genre_cards", root_table="genre", build=build_genre_cards, schema=GENRE_CARD,
                           cursor_key="genre_cards", page_size=20)


def custom_document_spec(spark: SparkSession, root: str) -> DataFrame:
    """Run the example ``genre_cards`` kind through the paged sync and return its index table."""
    store = work_dir(spark, "custom-spec")
    sync_documents(spark, GENRE_CARDS, root, store)
    t = KeyedTable(spark, f"{store}/{GENRE_CARDS.index}", "id").read(GENRE_CARD)
    return t if t is not None else spark.createDataFrame([], GENRE_CARD)
