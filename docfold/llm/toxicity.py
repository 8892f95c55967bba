"""Score texts for toxicity with a weighted lexicon, learned from labelled documents.

Texts are folded first: look-alike letters of other alphabets become Latin
ones, and digits and signs inside words become the letters they imitate.  The
lexicon holds words and word beginnings with the log-odds of their use in
toxic documents.  An Aho-Corasick automaton finds all of them in one pass.
Phrases in which such a word is harmless are entries without weight: no other
entry counts where it shares a word with one of them.  They are learned from
clean documents that use a suspicious word, before that word is weighed by its
other uses.  The sum of weights is normalised by the text's length and turned
into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Set
from dataclasses import dataclass
from math import exp, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.rows import ROW_MARK, read_documents, saved, slices, tag_rows, text_or_empty, without_rows

LABELLED_DOCUMENTS = 10_000  # texts used for fitting, at most about this many
BEGINNINGS = range(4, 8)  # word beginnings of these lengths are candidates besides whole words and phrases of two words
LEAST_TOXIC = 4  # toxic documents that must use an entry, and at least a hundredth of them
LEAST_WEIGHT = 4.0  # log-odds an entry must reach
SUSPICIOUS = 2.0  # log-odds from which a word's harmless phrases are looked for
LEAST_CLEAN = 4  # clean documents that must use a harmless phrase
# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = str.maketrans("авекмнорстухіјѕԁɡοαεικνρτυχ", "abekmhopctyxijsdgoaeiknptux")
IMITATIONS = str.maketrans("013457@$!", "oieastasi")
# Beside a letter; exclamation marks that end a word are punctuation.
IN_WORD = re.compile(r"[0-9@$!]+(?=[^\W\d_])|(?<=[^\W\d_])[0-9@$!]*[0-9@$]")
# Signs up to U+00BF, and the typographic quotes, dashes and spaces from U+2000 on.
PUNCTUATION = {c: " " for c in (*range(192), *range(0x2000, 0x2070)) if not chr(c).isalnum()}
WIDE = HOMOGLYPHS | PUNCTUATION


def fold(text: str) -> str:
    """Lower-case words, each between single spaces, with imitated letters restored."""
    text = IN_WORD.sub(lambda m: m[0].replace("11", "ll").translate(IMITATIONS), text.lower())
    text = text.translate(PUNCTUATION if text.isascii() else WIDE)
    return f" {' '.join(text.split())} "


@dataclass(frozen=True)
class Lexicon:
    weights: dict[str, float]  # entries begin with a space; whole words and phrases also end with one; harmless phrases weigh 0
    slope: float
    bias: float


class Scorer:
    """Applies a lexicon to texts."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        self.automaton.make_automaton()

    def density(self, text: str) -> float:
        """Summed weights of the longest entry at each place, per logarithm of the number of words."""
        folded = fold(text)
        best: dict[int, tuple[int, float]] = {}
        if self.lexicon.weights:
            for end, (size, weight) in self.automaton.iter(folded):
                start = end - size + 1
                if start not in best or size > best[start][0]:
                    best[start] = size, weight
        # The places where the first and the last word of each match begin.
        words = {start: (start, folded.rfind(" ", start, start + size - 1)) for start, (size, _) in best.items()}
        harmless = {place for start, (_, weight) in best.items() if not weight for place in words[start]}
        total = sum(weight for start, (_, weight) in best.items() if harmless.isdisjoint(words[start]))
        return total / log(9 + folded.count(" "))

    def score(self, text: str) -> float:
        x = self.lexicon.slope * self.density(text) + self.lexicon.bias
        return 1 / (1 + exp(-max(-30.0, min(30.0, x))))


def entries(text: str, harmless: Set[str] = frozenset()) -> set[str]:
    """Words, word beginnings and phrases of a text, without those that share a word with a harmless phrase."""
    words = fold(text).split()
    pairs = [f" {a} {b} " for a, b in zip(words, words[1:])]
    hidden = {place for k, pair in enumerate(pairs) if pair in harmless for place in (k, k + 1)} if harmless else set()
    shown = [w for k, w in enumerate(words) if k not in hidden] if hidden else words
    found = {f" {w} " for w in shown} | {f" {w[:n]}" for w in shown for n in BEGINNINGS if len(w) >= n}
    return found | {pair for k, pair in enumerate(pairs) if k not in hidden and k + 1 not in hidden}


def phrases_around(text: str, suspicious: Set[str]) -> set[str]:
    """The phrases of two words of which at least one is suspicious."""
    words = fold(text).split()
    return {f" {a} {b} " for a, b in zip(words, words[1:]) if f" {a} " in suspicious or f" {b} " in suspicious}


def found_in(texts: DataFrame, find: Callable[[str], set[str]]) -> DataFrame:
    """Rows ``(entry, clean, toxic)``: how many documents of each label hold what ``find`` returns."""
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            for text, y in zip(b["text"].to_pylist(), b["y"].to_pylist()):
                found = sorted(find(text))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([y] * len(found), pa.int32())], ["entry", "y"])

    return texts.mapInArrow(convert, "entry string, y int").groupBy("entry").agg(
        F.sum(1 - F.col("y")).alias("clean"), F.sum("y").alias("toxic"))


def count_known(texts: DataFrame, known: set[str], harmless: Set[str]) -> dict[str, tuple[int, int]]:
    """How many clean and toxic documents use each known entry outside harmless phrases."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {e: [0, 0] for e in known}
        for b in slices(batches):
            for text, y in zip(b["text"].to_pylist(), b["y"].to_pylist()):
                for e in entries(text, harmless) & seen.keys():
                    seen[e][y] += 1
        columns = [list(seen), [n[0] for n in seen.values()], [n[1] for n in seen.values()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["entry", "clean", "toxic"])

    counts = texts.mapInArrow(count, "entry string, clean long, toxic long").groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    return {r["entry"]: (r["clean"], r["toxic"]) for r in counts.collect()}


def fit_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic") -> Lexicon:
    """Learn a lexicon and its scale from documents with label 0 or 1.

    About ``LABELLED_DOCUMENTS`` labelled documents are used, chosen by a hash
    of the id, each text once; their entries are counted by Spark.  Documents without a label
    are not used.  Without documents of both labels, every score is the share
    of label 1, or 0 when there are no labels.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("y"))
    total = known.count()
    share = min(1.0, LABELLED_DOCUMENTS / max(total, 1))
    known = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = saved(docs.select(F.col(id_col).alias("_id"), text_or_empty(text_col).alias("text")).join(known, "_id")
                  .groupBy("text").agg(F.max("y").alias("y")))
    sizes = {r["y"]: r["count"] for r in texts.groupBy("y").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, 0.0, 30.0 if toxic else -30.0)

    def odds(counts: tuple[int, int]) -> float:
        return log((counts[1] + 0.5) / (toxic + 1)) - log((counts[0] + 0.5) / (clean + 1))

    # Entries of toxic documents come first; only those are then looked for in clean ones.
    used = found_in(texts.where("y = 1"), entries).where(F.col("toxic") >= max(LEAST_TOXIC, toxic // 100))
    counts = count_known(texts, {r["entry"] for r in used.select("entry").collect()}, frozenset())
    suspicious = {e for e, n in counts.items() if e.endswith(" ") and e.count(" ") == 2 and odds(n) >= SUSPICIOUS}
    around = found_in(texts, lambda text: phrases_around(text, suspicious)).where(F.col("clean") >= LEAST_CLEAN).collect()
    harmless = frozenset(r["entry"] for r in around if odds((r["clean"], r["toxic"])) < 0)
    if harmless:
        counts = count_known(texts, set(counts), harmless)
    weights = {e: odds(n) for e, n in counts.items() if n[1] >= LEAST_TOXIC and odds(n) >= LEAST_WEIGHT}
    weights |= {e: 0.0 for e in harmless if not weights.keys().isdisjoint(entries(e))}
    scorer = Scorer(Lexicon(weights, 0.0, 0.0))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([scorer.density(t) for t in b["text"].to_pylist()], pa.float64()), b["y"]], ["x", "y"])

    points = np.array(texts.mapInArrow(measure, "x double, y int").collect(), float)
    return Lexicon(weights, *_logistic(points[:, 0], points[:, 1]))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a lightly regularised logistic regression, by Newton steps."""
    rows, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        w += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.eye(2) * 0.1, rows.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(_row, doc_id, score)`` for every row; null and empty texts get the score of a text without entries."""
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for b in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [b["_row"], b["doc_id"], pa.array([scorer.score(t) for t in b["text"].to_pylist()], pa.float64())],
                ["_row", "doc_id", "score"])

    texts = tag_rows(docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(convert, f"_row {ROW_MARK}, doc_id {kind}, score double")


def held_out(id_col: str = "doc_id"):
    """A fifth of all ids, never used for fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without those that score 0.5 or more, all columns unchanged."""
    dropped = toxicity_scores(docs, lexicon).where("score >= 0.5").select("_row")
    return without_rows(docs, dropped)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its score, the decision at one half, and whether its label was held out."""
    docs = read_documents(spark, root)
    lexicon = fit_lexicon(docs, read_labels(spark, root).where(~held_out()))
    return toxicity_scores(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
