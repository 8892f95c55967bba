"""Text analysis and index tables: tokens, analyzer steps, postings, term statistics, keyword entries.

Tokens are produced per text value with ``posexplode`` of the tokenizer's
array, so tokenization is a map-side operation with no shuffle.  Postings
bring the texts of a document together before its tokens become rows; see
``analyze_by_document``.

Stemming is a pure function of the term, so the analyzer runs once per
frequent term and is joined back by a broadcast; see ``analyze_terms`` for
how tokens stay in their tasks with any number of different terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold import schemas
from docfold.functions.porter import porter_stem
from docfold.functions.russian import russian_stem
from docfold.functions.text import is_english_stop, is_russian_stop, lowercase, strip_possessive, word_tokens
from docfold.operators.partitioning import spread
from docfold.plans import catalog as C
from docfold.session import staged
from docfold.sources.tables import Catalog

FREQUENT_TERMS = 100_000  # a few megabytes of stems
GROUPED_TOKENS = 500_000  # in one task, about, when tokens are folded into postings


# ---- tokens -------------------------------------------------------------------

def tokenize_corpus(docs: DataFrame, key: str, fields: list[str], element: str | None = None) -> DataFrame:
    """One row per token: ``key``, ``field``, [``element``,] ``pos``, ``token``.

    ``docs`` has one text column per name in ``fields``; with ``element``
    given, rows are values of a list and that column carries their index.
    """
    parts = []
    for f in fields:
        cols = [F.col(key), F.lit(f).alias("field")] + ([F.col(element)] if element else [])
        parts.append(docs.select(*cols, F.posexplode(word_tokens(F.col(f))).alias("pos", "token")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def film_text_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of film titles and descriptions with their positions."""
    films = spread(Catalog(spark, root).filmwork.select("id", "title", "description"))
    return tokenize_corpus(films, "id", ["title", "description"])


def lowercase_tokens(spark: SparkSession, root: str) -> DataFrame:
    t = film_text_tokens(spark, root)
    return t.select("id", "field", "pos", lowercase(F.col("token")).alias("term"))


def english_stop_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Lowercased film tokens without English stop words; positions keep their gaps."""
    return lowercase_tokens(spark, root).where(~is_english_stop(F.col("term")))


def russian_stop_filtered(spark: SparkSession, root: str) -> DataFrame:
    return lowercase_tokens(spark, root).where(~is_russian_stop(F.col("term")))


def possessive_stripped(spark: SparkSession, root: str) -> DataFrame:
    t = lowercase_tokens(spark, root)
    return t.select("id", "field", "pos", strip_possessive(F.col("term")).alias("term"))


def english_stem_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct lowercased film term with its Porter stem."""
    vocab = lowercase_tokens(spark, root).select("term").distinct()
    return porter_stem(vocab, "term", "stem")


def russian_stem_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    vocab = lowercase_tokens(spark, root).select("term").distinct()
    return russian_stem(vocab, "term", "stem")


# ---- the full chain -----------------------------------------------------------------

def analyze_by_document(values: DataFrame) -> DataFrame:
    """The analyzed terms of ``values(doc_id, ..., text)``, one row each with ``pos`` and ``term`` in place of the text.

    Texts are tokenized once and stored.  All terms of a document come in one task, so that grouping them by
    document and anything else moves whole texts only, not single terms.  The number of tasks follows the number
    of tokens, so the memory of one does not grow with the corpus.
    """
    kept = [c for c in values.columns if c != "text"]
    stored = staged(values.select(*kept, word_tokens(F.col("text")).alias("tokens")).where(F.size("tokens") > 0), "tokens")
    total = stored.agg(F.sum(F.size("tokens"))).first()[0] or 0
    together = stored.repartition(total // GROUPED_TOKENS + 1, "doc_id")
    return analyze_terms(together.select(*kept, F.posexplode("tokens").alias("pos", "token")),
                         corpus=stored.select(F.explode("tokens").alias("token")))


def analyze_vocabulary(vocab: DataFrame, term: str, out: str) -> DataFrame:
    """Map each lowercased, non-stop term to its analyzed form; terms the chain drops are left out."""
    t = porter_stem(vocab, term, "__s")
    t = t.withColumn("__s", strip_possessive(F.col("__s"))).where(~is_russian_stop(F.col("__s")))
    return russian_stem(t, "__s", out).drop("__s")


def analyze_terms(tokens: DataFrame, token_col: str = "token", out: str = "term", corpus: DataFrame | None = None) -> DataFrame:
    """Apply lowercase, English stop, Porter, possessive, Russian stop and Russian stem in order.

    Dropped tokens are removed; original positions are kept.  The stemmers
    run once for each of the ``FREQUENT_TERMS`` most frequent terms, whose stems
    are broadcast and joined back on the term.  Tokens of rarer terms are few and
    stemmed one by one, so every token stays in its task, however many different
    terms there are.  ``corpus`` may hold the same tokens in a form that is
    cheaper to count.
    """
    def lowered(d: DataFrame) -> DataFrame:
        return d.withColumn("__t", lowercase(F.col(token_col))).where(~is_english_stop(F.col("__t")))

    t = lowered(tokens)
    counted = lowered(tokens if corpus is None else corpus).groupBy("__t").agg(F.count(F.lit(1)).alias("__n"))
    terms, rare = staged(counted, "terms"), None
    if terms.count() > FREQUENT_TERMS:
        terms = staged(terms.orderBy(F.desc("__n"), "__t").limit(FREQUENT_TERMS), "frequent-terms")
        rare = analyze_vocabulary(t.join(F.broadcast(terms.select("__t")), "__t", "left_anti"), "__t", "__r")
    joined = t.join(F.broadcast(staged(analyze_vocabulary(terms.select("__t"), "__t", "__r"), "stems")), "__t")
    if rare is not None:
        joined = joined.unionByName(rare)
    return joined.drop(token_col, "__t").withColumnRenamed("__r", out)


def ru_en_analyzed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The terms the search index stores for film titles and descriptions."""
    t = analyze_terms(film_text_tokens(spark, root))
    return t.select("id", "field", "pos", "term")


def documents_text_postings(spark: SparkSession, root: str) -> DataFrame:
    """Positional postings of the shared text corpus under the same analyzer."""
    docs = spread(Catalog(spark, root).documents.select("doc_id", "text"))
    t = analyze_by_document(docs)
    return t.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"),
                                           F.sort_array(F.collect_list("pos")).alias("positions"))


# ---- document postings --------------------------------------------------------------

def _tagged(field: str, element, value) -> Column:
    return F.struct(F.lit(field).alias("field"), element.cast("int").alias("element"), value.alias("text"))


def field_values(docs: DataFrame, schema, key: str = "id") -> DataFrame:
    """Every analyzed text value of the documents: (doc_id, field, element, text).

    Single-valued fields have element 0; list elements and nested objects
    carry their 0-based index in the document's list.  All values of a
    document are gathered into one array and exploded once, so the
    documents are read in a single pass.
    """
    parts = []
    for f in schema.fields:
        kind = f.metadata.get("kind")
        inner = schemas.element_struct(f)
        if kind in ("text", "text+raw") and inner is None:
            if f.dataType.typeName() == "array":
                parts.append(F.transform(F.col(f.name), _index_values(f.name, None)))
            else:
                parts.append(F.array(_tagged(f.name, F.lit(0), F.col(f.name))))
        elif inner is not None:
            for g in inner.fields:
                if g.metadata.get("kind") == "text":
                    parts.append(F.transform(F.col(f.name), _index_values(f"{f.name}.{g.name}", g.name)))
    values = F.flatten(F.array(*[F.coalesce(p, F.array().cast(_VALUES_TYPE)) for p in parts]))
    out = docs.select(F.col(key).alias("doc_id"), F.explode(values).alias("__v"))
    return out.select("doc_id", "__v.field", "__v.element", "__v.text").where(F.col("text").isNotNull())


_VALUES_TYPE = "array<struct<field:string,element:int,text:string>>"


def _index_values(field: str, inner: str | None):
    return lambda x, i: _tagged(field, i, x if inner is None else x[inner])


def text_postings(docs: DataFrame, schema, key: str = "id") -> DataFrame:
    """Positional postings of every analyzed field: (doc_id, field, term, tf, positions)."""
    t = analyze_by_document(field_values(docs, schema, key))
    return t.groupBy("doc_id", "field", "term").agg(
        F.count(F.lit(1)).alias("tf"),
        F.sort_array(F.collect_list(F.struct(F.col("element"), F.col("pos").cast("int").alias("pos")))).alias(
            "positions"))


def movies_text_postings(spark: SparkSession, root: str) -> DataFrame:
    return text_postings(C.movies_full_build(spark, root), schemas.MOVIE)


def genres_text_postings(spark: SparkSession, root: str) -> DataFrame:
    return text_postings(C.genres_full_build(spark, root), schemas.GENRE_DOC)


def persons_text_postings(spark: SparkSession, root: str) -> DataFrame:
    return text_postings(C.persons_full_build(spark, root), schemas.PERSON_DOC)


def term_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per field and term: documents holding it and total occurrences (partial aggregation first)."""
    p = movies_text_postings(spark, root)
    return p.groupBy("field", "term").agg(F.count(F.lit(1)).alias("docs"), F.sum("tf").alias("occurrences"))


# ---- exact values and nested children -------------------------------------------------

def exact_value_index(docs: DataFrame, schema, index_name: str, key: str = "id") -> DataFrame:
    """Distinct (index_name, doc_id, field, value, number) entries of the keyword and float fields.

    All entries of a document are gathered into one array, made distinct there and
    exploded once, so entries are never shuffled.  Documents must have unique keys.
    """
    def entry(field: str, value, number) -> Column:
        return F.struct(F.lit(field).alias("field"), value.cast("string").alias("value"),
                        number.cast("float").alias("number"))
    none = F.lit(None)
    parts = []
    for f in schema.fields:
        kind = f.metadata.get("kind")
        if kind == "keyword":
            if f.dataType.typeName() == "array":
                parts.append(F.transform(F.col(f.name), _keyword_entry(f.name)))
            else:
                parts.append(F.array(entry(f.name, F.col(f.name), none)))
        elif kind == "text+raw":
            parts.append(F.array(entry(f"{f.name}.raw", F.col(f.name), none)))
        elif kind == "float":
            parts.append(F.array(entry(f.name, none, F.col(f.name))))
    entries = F.flatten(F.array(*[F.coalesce(p, F.array().cast(_ENTRY_TYPE)) for p in parts]))
    out = docs.select(F.lit(index_name).alias("index_name"), F.col(key).alias("doc_id"),
                      F.explode(F.array_distinct(entries)).alias("__e"))
    out = out.select("index_name", "doc_id", "__e.field", "__e.value", "__e.number")
    return out.where(F.col("value").isNotNull() | F.col("number").isNotNull())


_ENTRY_TYPE = "array<struct<field:string,value:string,number:float>>"


def _keyword_entry(field: str):
    return lambda x: F.struct(F.lit(field).alias("field"), x.cast("string").alias("value"),
                              F.lit(None).cast("float").alias("number"))


def keyword_index_all(spark: SparkSession, root: str) -> DataFrame:
    """Exact-value index entries of all three indices."""
    out = exact_value_index(C.movies_full_build(spark, root), schemas.MOVIE, "movies")
    for index in ("genre", "person"):
        roots = C.checked_roots(spark, root, index).where(F.size("errors") == 0)
        out = out.unionByName(exact_value_index(roots, schemas.without_lists(schemas.DOCUMENT_SCHEMAS[index]), index))
    return out


# ---- suggestions to users and editors -----------------------------------------------------------------------

PREFIX_LENGTH = 20
SUGGESTED = 10  # films of a prefix, and words of a genre


def title_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For the first characters of any title, up to ``PREFIX_LENGTH``, the best-rated films that begin so.

    Titles are compared by their lower-case words.  The ranking keeps at most ``SUGGESTED``
    films of a prefix in every task before it shuffles, so a common first letter is no burden.
    """
    words = F.transform(word_tokens(F.col("title")), lambda w: lowercase(w))
    titles = C.movies_full_build(spark, root).select("id", "title", "imdb_rating", F.array_join(words, " ").alias("key")).where("key <> ''")
    sizes = F.sequence(F.lit(1), F.least(F.length("key"), F.lit(PREFIX_LENGTH)))
    typed = titles.select(F.explode(F.transform(sizes, lambda n: F.substring("key", F.lit(1), n))).alias("prefix"), "id", "title", "imdb_rating")
    best = Window.partitionBy("prefix").orderBy(F.desc("imdb_rating"), "id")
    return typed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= SUGGESTED).select("prefix", "rank", "id", "title", "imdb_rating")


def genre_marking_words(spark: SparkSession, root: str) -> DataFrame:
    """The ``SUGGESTED`` words of each genre that are most typical of its films, for editors who classify others.

    With shares g/G of the genre's documents and n/N of all that hold a word, the score is
    (g/G - n/N) * (g/G) / (n/N); only words in at least three of the genre's documents count.
    Documents are counted map-side first, so neither a common word nor a large genre is gathered.
    """
    held = F.array_distinct(F.transform(F.concat(word_tokens(F.col("title")), word_tokens(F.col("description"))), lambda w: lowercase(w)))
    docs = staged(C.movies_full_build(spark, root).select(F.array_distinct("genre").alias("genres"), held.alias("words")), "document-words")
    total = docs.count()
    of_word = docs.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    of_genre = docs.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("size"))
    both = docs.select(F.explode("genres").alias("genre"), "words").select("genre", F.explode("words").alias("word"))
    both = both.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("genre_docs")).where("genre_docs >= 3")
    # The score times G * G: whole numbers and one division, so equal scores compare as equal.
    scaled = F.col("genre_docs") * (F.col("genre_docs") * total - F.col("docs") * F.col("size")) / F.col("docs")
    scored = both.join(of_word, "word").join(of_genre, "genre").withColumn("scaled", scaled).where("scaled > 0")
    best = Window.partitionBy("genre").orderBy(F.desc("scaled"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= SUGGESTED).select(
        "genre", "rank", "word", "genre_docs", "docs", (F.col("scaled") / F.col("size") / F.col("size")).alias("score"))
