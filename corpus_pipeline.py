"""From raw documents to packed training sequences, in stages that each write what they keep.

Every stage takes ``(spark, docs, sf_dir)`` and, but for the last, returns the
columns of ``documents``.  A stage reads what the one before it wrote, so a
lost executor never costs more than the stage in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfold.llm.decontamination import drop_contaminated, read_benchmark
from docfold.llm.exact_dedup import drop_copies
from docfold.llm.packing import pack
from docfold.llm.rows import read_documents, stored
from docfold.llm.simhash import drop_near_duplicates
from docfold.llm.tokens import tokenizer_file
from docfold.llm.toxicity import drop_toxic, fit_lexicon, held_out, read_labels


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labelled ones finds toxic."""
    return drop_toxic(docs, fit_lexicon(docs, read_labels(spark, sf_dir).where(~held_out())))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 4096 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents below ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
