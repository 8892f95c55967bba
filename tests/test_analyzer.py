"""Tokenizer, stop words, stemmers and the full analyzer chain."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from docfold.functions.porter import porter_stem
from docfold.functions.russian import russian_stem
from docfold.functions.text import RUSSIAN_STOP_WORDS, strip_possessive, word_tokens
from docfold.plans import analysis, catalog
from docfold.plans.analysis import analyze_terms, text_postings, tokenize_corpus
from docfold import schemas


def tokens_of(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(word_tokens(F.col("t")).alias("w")).collect()[0].w


@pytest.mark.parametrize("text,expected", [
    ("R2-D2 3.14", ["R2", "D2", "3.14"]),
    ("U.S.A. 1,000 Lucas's naïve", ["U.S.A", "1,000", "Lucas's", "naïve"]),
    ("a|b — c", ["a", "b", "c"]),
    ("foo_bar ___ ½", ["foo_bar"]),
    ("don't rock’n’roll end.Next", ["don't", "rock’n’roll", "end.Next"]),
    ("", []),
    (None, []),
])
def test_tokens(spark, text, expected):
    assert tokens_of(spark, text) == expected


def test_long_segment_is_cut(spark):
    w = tokens_of(spark, "x" * 600)
    assert [len(t) for t in w] == [255, 255, 90]


def analyzed(spark, text):
    df = spark.createDataFrame([(1, text)], "id int, text string")
    rows = analyze_terms(tokenize_corpus(df, "id", ["text"])).orderBy("pos").collect()
    return [(r.pos, r.term) for r in rows]


@pytest.mark.parametrize("text,expected", [
    ("The ships are running", [(1, "ship"), (3, "run")]),
    ("caresses ponies relational", [(0, "caress"), (1, "poni"), (2, "relat")]),
    ("Lucas's", [(0, "lucas'")]),
    ("Старые книги и фильмы", [(0, "стар"), (1, "книг"), (3, "фильм")]),
    ("R2-D2 3.14", [(0, "r2"), (1, "d2"), (2, "3.14")]),
    ("to be or not to be", []),
    ("", []),
    (None, []),
])
def test_chain(spark, text, expected):
    assert analyzed(spark, text) == expected


ENGLISH = [("caresses", "caress"), ("ponies", "poni"), ("ties", "ti"), ("cats", "cat"), ("feed", "feed"),
           ("agreed", "agre"), ("plastered", "plaster"), ("motoring", "motor"), ("sing", "sing"),
           ("conflated", "conflat"), ("troubled", "troubl"), ("sized", "size"), ("hopping", "hop"),
           ("falling", "fall"), ("hissing", "hiss"), ("filing", "file"), ("happy", "happi"), ("sky", "sky"),
           ("conditional", "condit"), ("rational", "ration"), ("digitizer", "digit"), ("radicalli", "radic"),
           ("vietnamization", "vietnam"), ("hopefulness", "hope"), ("sensibiliti", "sensibl"),
           ("triplicate", "triplic"), ("formative", "form"), ("electrical", "electr"), ("goodness", "good"),
           ("revival", "reviv"), ("allowance", "allow"), ("airliner", "airlin"), ("adjustable", "adjust"),
           ("replacement", "replac"), ("adoption", "adopt"), ("homologous", "homolog"), ("effective", "effect"),
           ("bowdlerize", "bowdler"), ("probate", "probat"), ("rate", "rate"), ("controll", "control"),
           ("roll", "roll"), ("archaeology", "archaeolog"), ("generalizations", "gener"), ("sayings", "sai"),
           ("yyyy", "yyyi"), ("is", "is"), ("lucas's", "lucas'"), ("крики", "крики")]

RUSSIAN = [("старые", "стар"), ("книги", "книг"), ("фильмы", "фильм"), ("важнейшими", "важн"),
           ("бесконечности", "бесконечн"), ("разговаривавшими", "разговарива"), ("любовью", "любов"),
           ("проститься", "прост"), ("красивейший", "красив"), ("подлинность", "подлин"), ("играющий", "игра"),
           ("денный", "ден"), ("кль", "кль"), ("всь", "всь"), ("ь", "ь"), ("hello", "hello"), ("2024", "2024")]


def test_porter(spark):
    df = spark.createDataFrame([(a,) for a, _ in ENGLISH], "term string")
    got = {r.term: r.stem for r in porter_stem(df, "term", "stem").collect()}
    assert got == dict(ENGLISH)


def test_russian(spark):
    df = spark.createDataFrame([(a,) for a, _ in RUSSIAN], "term string")
    got = {r.term: r.stem for r in russian_stem(df, "term", "stem").collect()}
    assert got == dict(RUSSIAN)


def test_stem_output_accepts_filters(spark):
    # A filter on the stem must not be pushed into the step projections.
    df = spark.createDataFrame([(a,) for a, _ in ENGLISH], "term string")
    out = porter_stem(df, "term", "stem").where(F.col("stem").startswith("h"))
    assert {r.stem for r in out.collect()} == {"hop", "hiss", "happi", "hope", "homolog"}


def test_possessive(spark):
    df = spark.createDataFrame([("lucas's",), ("it’s",), ("'s",), ("bass",)], "t string")
    assert [r.p for r in df.select(strip_possessive(F.col("t")).alias("p")).collect()] == ["lucas", "it", "", "bass"]


def test_russian_stop_list():
    assert len(RUSSIAN_STOP_WORDS) == 159 and len(set(RUSSIAN_STOP_WORDS)) == 159


def test_postings_positions(spark):
    doc = spark.createDataFrame(
        [("m1", "The ships", None, "Ann Lee|Ann", ["Ships ahoy", None], None, None, None)],
        "id string, title string, description string, director string, actors_names array<string>, "
        "writers_names array<string>, actors array<struct<id:string,name:string>>, "
        "writers array<struct<id:string,name:string>>")
    rows = {(r.field, r.term): (r.tf, [(p.element, p.pos) for p in r.positions])
            for r in text_postings(doc, schemas.MOVIE).collect()}
    assert rows == {("title", "ship"): (1, [(0, 1)]), ("director", "ann"): (2, [(0, 0), (0, 2)]),
                    ("director", "lee"): (1, [(0, 1)]), ("actors_names", "ship"): (1, [(0, 0)]),
                    ("actors_names", "ahoi"): (1, [(0, 1)])}


def test_long_runs_and_symbols(spark):
    df = spark.createDataFrame([("a1" * 50_000,), ("● one ✓ two 🎬 ❤",)], "t string")
    long, signs = [r.w for r in df.select(word_tokens(F.col("t")).alias("w")).collect()]
    assert "".join(long) == "a1" * 50_000 and max(map(len, long)) == 255
    assert signs == ["one", "two", "🎬", "❤"]


def test_rare_and_frequent_terms_give_the_same_tokens(spark, monkeypatch):
    rows = [(k, "the running ships " * 20 + f"word{k} lucas's книги") for k in range(30)]
    tokens = analysis.tokenize_corpus(spark.createDataFrame(rows, "id int, text string"), "id", ["text"])
    want = sorted(map(str, analysis.analyze_terms(tokens).select("id", "pos", "term").collect()))
    monkeypatch.setattr(analysis, "FREQUENT_TERMS", 3)
    assert sorted(map(str, analysis.analyze_terms(tokens).select("id", "pos", "term").collect())) == want


def test_suggestions_match_a_plain_ranking(spark, sf0001):
    films = catalog.movies_full_build(spark, sf0001).select("id", "title", "imdb_rating", word_tokens(F.col("title")).alias("words")).collect()
    by_prefix = {}
    for f in films:
        key = " ".join(f.words).lower()
        for n in range(1, min(20, len(key)) + 1):
            by_prefix.setdefault(key[:n], []).append((-f.imdb_rating, f.id, f.title))
    want = {(p, rank, i, t, -r) for p, found in by_prefix.items() for rank, (r, i, t) in enumerate(sorted(found)[:10], 1)}
    assert {tuple(r) for r in analysis.title_suggestions(spark, sf0001).collect()} == want


def test_marking_words_match_exact_fractions(spark, sf0001):
    docs = catalog.movies_full_build(spark, sf0001).select(
        "genre", F.concat(word_tokens(F.col("title")), word_tokens(F.col("description"))).alias("words")).collect()
    held = [(set(d.genre), {w.lower() for w in d.words}) for d in docs]
    n, size = Counter(w for _, words in held for w in words), Counter(g for genres, _ in held for g in genres)
    both = Counter((g, w) for genres, words in held for g in genres for w in words)
    scores = {}
    for (g, w), k in both.items():
        share, overall = Fraction(k, size[g]), Fraction(n[w], len(held))
        if k >= 3 and share > overall:
            scores.setdefault(g, []).append((-(share - overall) * share / overall, w))
    want = {(g, rank, w, both[g, w], n[w], round(float(-x), 9)) for g, found in scores.items() for rank, (x, w) in enumerate(sorted(found)[:10], 1)}
    got = analysis.genre_marking_words(spark, sf0001).collect()
    assert {(*tuple(r)[:5], round(r.score, 9)) for r in got} == want and len(got) == len(want) > 20
