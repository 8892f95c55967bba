"""Find benchmark passages in documents by a prefix-filtered set join.

A document is contaminated where it repeats ``window`` consecutive words of a
benchmark item (all words of a shorter item).  A document can only hold a
window if it holds all its words, so the necessary prefix of a window, with
its words ordered by how few documents use them, is its rarest word alone:
the anchor.  Documents without any anchor are never looked at again.  In the
others, words are joined with the anchors, and the words on both sides are
compared in order, which finds every occurrence exactly.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.llm.rows import read_documents, row_list, stored, tag_rows, text_or_empty, without_rows

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # applied after A-Z are lower-cased
BLOCK_WORDS = 200_000  # benchmark words joined, and broadcast, at a time
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text_or_empty(text), CAPITALS, CAPITALS.lower()), SEPARATORS), "")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: how much of it repeats benchmark items, and which.

    Columns: ``_row`` (see ``tag_rows``), ``doc_id``, ``n_words``, ``n_hit``
    (words inside a repeated window) and ``items`` (the ids, as sorted
    strings).  Null and empty texts have no words and no hits; neither do items
    without words.  Equal items are all reported; an item without an id is
    reported as ``null``.

    A large benchmark is taken in blocks of items, each small enough to
    broadcast, and each read against all documents.
    """
    items = stored(benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"),
                                    words_of(F.col(item_text_col)).alias("words")).where(F.size("words") > 0), "items")
    blocks = ceil((items.agg(F.sum(F.size("words"))).first()[0] or 0) / BLOCK_WORDS)
    texts = tag_rows(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).select(
        "_row", "doc_id", words_of(F.col("text")).alias("words"))
    found = []
    for block in range(max(blocks, 1)):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(max(blocks, 1))) == block)
        known = [r[0] for r in part.select(F.explode("words").alias("w")).distinct().collect()]
        shared = F.expr(f"array_distinct(filter(words, w -> {_is_one_of('w', known)}))")
        sets = stored(texts.select("_row", "doc_id", F.size("words").alias("n_words"), shared.alias("shared")), "shared-words")
        anchors = stored(_anchors(part, sets, window), "anchors")
        rare = [r[0] for r in anchors.select("anchor").distinct().collect()]
        suspects = sets.where(F.expr(f"exists(shared, w -> {_is_one_of('w', rare)})")).select("_row")
        found.append(_occurrences(texts.join(row_list(suspects), "_row", "left_semi"), anchors, rare, window))
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    per_row = hits.groupBy("_row").agg(
        _covered(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return sets.select("_row", "doc_id", F.col("n_words").cast("long")).join(per_row, "_row", "left").select(
        "_row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _anchors(items: DataFrame, sets: DataFrame, window: int) -> DataFrame:
    """The rarest word of every window, with up to ``window - 1`` item words on both sides."""
    usage = sets.select(F.explode("shared").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    tagged = items.withColumn("key", F.xxhash64("item", "words")).dropDuplicates(["item", "words"])
    placed = tagged.select("key", F.posexplode("words").alias("at", "word")).join(usage, "word")
    size = F.least(F.size("words"), F.lit(window))
    around = Window.partitionBy("key").orderBy("at").rowsBetween(0, window - 1)
    # Words that no document holds drop out of ``placed``; a window that contains one cannot occur.
    runs = placed.select("key", "at", F.min(F.struct("n_docs", "word", "at")).over(around).alias("low"),
                         F.max("at").over(around).alias("last"), F.count(F.lit(1)).over(around).alias("n"))
    starts = runs.join(tagged, "key").where((F.col("n") >= size) & (F.col("last") - F.col("at") + 1 >= size))
    at = F.col("at")
    return (starts.select("item", "words", F.col("low.word").alias("anchor"), F.col("low.at").alias("at"), size.alias("size"))
            .distinct()
            .select("anchor", "item", "size",
                    F.reverse(F.slice("words", F.greatest(at - window + 2, F.lit(1)), F.least(at, F.lit(window - 1)))).alias("left"),
                    F.slice("words", at + 2, F.lit(window - 1)).alias("right"))
            .groupBy("anchor", "size", "left", "right").agg(F.collect_set("item").alias("items")))


def _occurrences(texts: DataFrame, anchors: DataFrame, rare: list[str], window: int) -> DataFrame:
    """Word ranges ``[start, end)`` of ``texts`` that repeat at least a whole window around an anchor."""
    places = F.expr(f"array_compact(transform(words, (w, i) -> if({_is_one_of('w', rare)}, i, null)))")
    around = F.transform(places, lambda i: F.struct(
        i.alias("at"), F.get("words", i).alias("word"),
        F.reverse(F.slice("words", F.greatest(i - window + 2, F.lit(1)), F.least(i, F.lit(window - 1)))).alias("before"),
        F.slice("words", i + 2, F.lit(window - 1)).alias("after")))
    found = texts.select("_row", F.explode(around).alias("x")).select("_row", "x.*").join(
        F.broadcast(anchors), F.col("word") == F.col("anchor"))
    ranges = found.select("_row", "at", "size", "items", _agreeing(F.col("before"), F.col("left")).alias("l"),
                          _agreeing(F.col("after"), F.col("right")).alias("r")).where("l + r + 1 >= size")
    return ranges.select("_row", (F.col("at") - F.col("l")).alias("start"), (F.col("at") + F.col("r") + 1).alias("end"), "items")


def _is_one_of(name: str, words: list[str]) -> str:
    """SQL that looks ``name`` up in a fixed set; words hold no quotes or backslashes."""
    return f"{name} in ({', '.join(f'{chr(39)}{w}{chr(39)}' for w in words)})" if words else "false"


def _agreeing(a: Column, b: Column) -> Column:
    """How many leading words two lists share."""
    first_other = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(first_other == 0, F.size(b)).otherwise(first_other - 1).cast("int")


def _covered(ranges: Column) -> Column:
    """Number of words inside sorted ranges that may overlap."""
    def add(done, x):
        return F.struct((done["n"] + F.greatest(x["end"] - F.greatest(done["to"], x["start"]), F.lit(0))).alias("n"),
                        F.greatest(done["to"], x["end"]).alias("to"))
    return F.aggregate(ranges, F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), add, lambda done: done["n"].cast("long"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark window, all columns unchanged."""
    dropped = benchmark_hits(docs, benchmark, window).where("n_hit > 0").select("_row")
    return without_rows(docs, dropped)


def read_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of words, those repeated from benchmark items, and a digest of the items' ids."""
    hits = benchmark_hits(read_documents(spark, root), read_benchmark(spark, root))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
