"""Write token sequences in training order, as binary files that are read front to back.

Documents are cut into sequences of a fixed number of tokens.  A keyed Feistel
permutation of all pairs of row and piece says where a sequence belongs: it
acts on a power of four and walks its cycles until a value within the range
comes out, so values are unique.  Equal ranges of these values are files, and
the order inside a file is that of the values.  A sequence's global slot is its
place there plus the sizes of the files before it.  The order depends only on
the key and the stored table, and no sequence is counted beforehand.

Every sequence is a record of ``STRIDE`` bytes that also names its document, so
a reader finds a slot by arithmetic and can go on from there after a stop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.llm.rows import read_documents, saved, slices, tag_rows, text_or_empty
from docfold.llm.tokens import byte_encoder, tokenizer_file
from docfold.session import work_dir

SEQUENCE_TOKENS = 512
END_OF_TEXT = 50256  # closes every document and fills up its last sequence
FILE_RECORDS = 100_000  # in a file, at most about; readers hold a file, a tenth of a gigabyte, in memory
RECORD = np.dtype([("doc_id", "<i8"), ("piece", "<i4"), ("n_tokens", "<i4"), ("ids", "<u2", SEQUENCE_TOKENS), ("end", "u1")])
STRIDE = RECORD.itemsize
NO_ID = -(2**63)
FEISTEL_ROUNDS = 4


def feistel(place: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of ``range(size)``, applied to an array of places."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for turn in range(FEISTEL_ROUNDS):
            mixed = (right + np.uint64((key * 31 + turn * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << np.uint64(half)) | right

    out = once(place.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def numbered_texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Rows ``(number, doc_id, text)`` of a stored table, each with a number of its own, and the end of the numbers.

    A row's number is its place in its file plus the sizes of the files before it.
    """
    texts = tag_rows(docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = saved(texts.groupBy("_row.file").agg((F.max("_row.place") + 1).alias("size")).withColumn(
        "first", F.coalesce(F.sum("size").over(before), F.lit(0))))
    end = files.agg(F.max(F.col("first") + F.col("size"))).first()[0] or 0
    numbered = texts.join(F.broadcast(files), F.col("_row.file") == F.col("file"))
    return numbered.select((F.col("first") + F.col("_row.place")).alias("number"), "doc_id", "text"), end


def write_training_order(docs: DataFrame, vocabulary: str, path: str, key: int = 1, id_col: str = "doc_id",
                         text_col: str = "text") -> None:
    """Write all sequences of a stored table below ``path``: file ``k`` is the only one in the folder ``file=k``.

    Ids must be integers.  Null and empty texts give one sequence that holds
    only end-of-text tokens.  A table without rows gives a folder without files.
    """
    # A token has at least one byte, which bounds the sequences of a text and of all texts.
    length = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    pieces = F.ceil(length / SEQUENCE_TOKENS)
    most_pieces, most_records = docs.agg(F.max(pieces), F.sum(pieces)).first()
    texts, rows = numbered_texts(docs, id_col, text_col)
    values = max(1, rows * (most_pieces or 1))
    files = 1 + (most_records or 0) // FILE_RECORDS
    width = -(-values // files)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, press = byte_encoder(vocabulary), zstandard.ZstdCompressor(1)
        for b in slices(batches, 64):
            source, piece, length, data = [], [], [], []
            for k, text in enumerate(b["text"].to_pylist()):
                ids = np.array([*codec.encode_ordinary(text), END_OF_TEXT], "<u2")
                for n, start in enumerate(range(0, len(ids), SEQUENCE_TOKENS)):
                    part = ids[start:start + SEQUENCE_TOKENS]
                    source.append(k)
                    piece.append(n)
                    length.append(len(part))
                    data.append(press.compress(part.tobytes()))  # for the shuffle that follows
            value = feistel(b["number"].to_numpy()[source] + rows * np.array(piece, np.int64), values, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array((value // width).astype(np.int32)), pa.array(value), b["doc_id"].take(pa.array(source, pa.int32())),
                 pa.array(piece, pa.int32()), pa.array(length, pa.int32()), pa.array(data, pa.binary())],
                ["file", "value", "doc_id", "piece", "n_tokens", "ids"])

    def record(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = zstandard.ZstdDecompressor()
        for b in slices(batches, 4096):
            records = np.zeros(b.num_rows, RECORD)
            records["doc_id"] = b["doc_id"].fill_null(NO_ID).to_numpy()
            records["piece"], records["n_tokens"] = b["piece"].to_numpy(), b["n_tokens"].to_numpy()
            records["ids"] = END_OF_TEXT
            for row, ids in zip(records["ids"], b["ids"].to_pylist()):
                known = np.frombuffer(plain.decompress(ids), "<u2")
                row[:len(known)] = known
            raw = records.tobytes()
            data = [raw[at:at + STRIDE - 1] for at in range(0, len(raw), STRIDE)]
            yield pa.RecordBatch.from_arrays([b["file"], pa.array(data, pa.binary())], ["file", "data"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    sequences = texts.mapInArrow(cut, f"file int, value long, doc_id {kind}, piece int, n_tokens int, ids binary")
    placed = sequences.repartitionById(files, F.col("file")).sortWithinPartitions("file", "value").mapInArrow(record, "file int, data binary")
    # The text writer ends each record with a line feed, and commits files as Spark does for any table.
    placed.select("file", F.col("data").cast("string").alias("value")).write.partitionBy("file").text(path)


def read_training_order(spark: SparkSession, path: str, first_slot: int = 0) -> DataFrame:
    """Rows ``(slot, doc_id, piece, n_tokens, ids)`` from ``first_slot`` on; ``ids`` are 16-bit little-endian.

    Files that end before the slot are not read.
    """
    files = spark.read.format("binaryFile").load(path)
    if "file" not in files.columns:  # nothing was written
        files = files.withColumn("file", F.lit(0))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = files.select("file", (F.col("length") / STRIDE).cast("long").alias("n")).withColumn(
        "start", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("start") + F.col("n") > first_slot)

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            start = b["start"][0].as_py()
            data = np.frombuffer(b["content"][0].as_buffer(), RECORD)
            for at in range(max(0, first_slot - start), len(data), 4096):
                part = data[at:at + 4096]
                ids = np.ascontiguousarray(part["ids"])
                doc_id = np.ascontiguousarray(part["doc_id"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(start + at + np.arange(len(part))), pa.array(doc_id, mask=doc_id == NO_ID),
                     pa.array(np.ascontiguousarray(part["piece"])), pa.array(np.ascontiguousarray(part["n_tokens"])),
                     pa.array([row.tobytes() for row in ids], pa.binary())], ["slot", "doc_id", "piece", "n_tokens", "ids"])

    return files.select("file", "content").join(F.broadcast(starts.select("file", "start")), "file").select(
        "start", "content").mapInArrow(convert, "slot long, doc_id long, piece int, n_tokens int, ids binary")


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents in training order and list the sequences as the files hold them."""
    path = work_dir(spark, "training-order")
    write_training_order(read_documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"), path)
    return read_training_order(spark, path).select("slot", "doc_id", "piece", "n_tokens", F.crc32("ids").alias("ids_crc32"))
