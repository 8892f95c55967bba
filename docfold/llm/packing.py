"""Pack tokenized documents into as few fixed-size sequences as possible.

Only the number of pieces of each length matters for a packing, and lengths
are bounded by the capacity, so the plan is made on that short table.  It
starts from plain best fit as the incumbent.  Bin completion then takes the
largest remaining length and completes its sequence: a depth-first search over
fillings in decreasing lengths, which visits a filling before those it
dominates and leaves branches that cannot waste less.  The filling is repeated
as often as the counts allow.  Spark then places every piece by its rank among
pieces of its length.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.rows import numbered, read_documents, saved, slices, text_or_empty
from docfold.llm.tokens import WordEncoder, tokenizer_file

CAPACITY = 4096
END_OF_DOCUMENT = 1
STEPS = 2000  # fillings looked at before the best one so far is taken
RANK_BITS = 48


def pieces_of(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, piece, start, length, ids_crc32)``: documents cut only where they exceed the capacity."""
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        for b in slices(batches):
            source, rows = [], []
            for k, text in enumerate(b["text"].to_pylist()):
                ids = array("I", encoder.encode(text))
                ids.append(END_OF_DOCUMENT)
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    source.append(k)
                    rows.append((piece, start, len(part), zlib.crc32(part.tobytes())))
            numbers = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].take(pa.array(source, pa.int32())), pa.array(numbers[:, 0].astype(np.int32)),
                 *[pa.array(numbers[:, c]) for c in (1, 2, 3)]], ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(convert, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_filling(room: int, counts: list[int], lengths: int, enough: int) -> dict[int, int]:
    """How many pieces of which lengths fill ``room`` but for a waste of ``enough``, or else the least waste found.

    ``lengths`` has a bit for each length that is left.  The first filling looked at takes
    as many as fit of each length, from the longest on, and is always completed.  Every step down
    the search settles a whole length, so its depth is bounded by the room, not by the number of pieces.
    """
    best, waste, steps = {}, room + 1, 0

    def fill(room: int, top: int, chosen: dict[int, int]) -> None:
        nonlocal best, waste, steps
        length = (lengths & ((1 << (min(room, top) + 1)) - 1)).bit_length() - 1
        if length <= 0 and room < waste:  # nothing more fits
            best, waste = dict(chosen), room
        while length > 0 and waste > enough:
            below = _most_below(length, counts, lengths, room)
            for uses in range(min(counts[length], room // length), 0, -1):
                if room - uses * length - below >= waste:
                    break  # with fewer of this length, all that is left is too little to waste less
                chosen[length] = uses
                fill(room - uses * length, length - 1, chosen)
                del chosen[length]
                steps += 1
                if waste <= enough or steps >= STEPS:
                    return
            length = (lengths & ((1 << length) - 1)).bit_length() - 1
            if room - below >= waste:
                return

    fill(room, room, {})
    return best


def _most_below(length: int, counts: list[int], lengths: int, enough: int) -> int:
    """The sum of all pieces shorter than ``length``, or some sum that is enough."""
    total = 0
    while total < enough and (length := (lengths & ((1 << length) - 1)).bit_length() - 1) > 0:
        total += length * counts[length]
    return total


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """The best of several plans; plain best fit is the first to beat.

    Filling sequences completely can use up short pieces that later sequences
    need, so searches differ in the waste that they tolerate.  The search ends
    with the first plan that no other can beat.

    Rows ``(length, first rank, uses, first sequence, offset)``, sorted by length and rank:
    pieces of a length take, from ``first rank`` on, ``uses`` places in each of the sequences that
    follow ``first sequence``, starting at ``offset``.
    """
    bound = -(-sum(n * c for n, c in histogram.items()) // capacity)
    best = best_fit(histogram, capacity)
    for enough in (0, capacity // 512, capacity // 128, capacity // 32):
        if _sequences(best) <= bound:
            break
        best = min(best, completed(histogram, capacity, enough), key=_sequences)
    plan, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for filling, copies in best:
        offset = 0
        for n, uses in filling.items():
            plan.append((n, taken[n], uses, sequence, offset))
            taken[n] += uses * copies
            offset += n * uses
        sequence += copies
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


Fillings = list[tuple[dict[int, int], int]]  # how many pieces of which lengths share a sequence, and how many sequences are alike


def _sequences(fillings: Fillings) -> int:
    return sum(copies for _, copies in fillings)


def best_fit(histogram: dict[int, int], capacity: int) -> Fillings:
    """Each piece, longest first, goes where the least room is left that it fits in."""
    groups: dict[int, Fillings] = {}  # by room left
    rooms = 0  # a bit for each room that a group has
    for n in sorted(histogram, reverse=True):
        left = histogram[n]
        while left:
            tight = rooms >> n
            room = n + (tight & -tight).bit_length() - 1 if tight else capacity
            filling, copies = groups[room].pop() if tight else ({}, -(-left // (capacity // n)))
            if tight and not groups[room]:
                rooms &= ~(1 << room)
            uses = room // n
            full = min(copies, left // uses)
            rest = left - full * uses if full < copies else 0
            for k, alike in ((uses, full), (rest, int(rest > 0)), (0, copies - full - (rest > 0))):
                if alike:
                    groups.setdefault(room - k * n, []).append(({**filling, n: k} if k else filling, alike))
                    rooms |= 1 << (room - k * n)
            left -= full * uses + rest
    return [x for group in groups.values() for x in group]


def completed(histogram: dict[int, int], capacity: int, enough: int) -> Fillings:
    """Complete the sequence of the longest piece that is left, as often as the counts allow, until none is."""
    counts = [histogram.get(n, 0) for n in range(capacity + 1)]
    lengths = sum(1 << n for n, c in enumerate(counts) if c)
    fillings = []
    while lengths:
        largest = lengths.bit_length() - 1
        counts[largest] -= 1
        left = lengths if counts[largest] else lengths & ~(1 << largest)
        others = best_filling(capacity - largest, counts, left, enough)
        counts[largest] += 1
        filling = {largest: 1 + others.pop(largest, 0), **others}
        copies = min(counts[n] // uses for n, uses in filling.items())
        fillings.append((filling, copies))
        for n, uses in filling.items():
            counts[n] -= uses * copies
            if not counts[n]:
                lengths &= ~(1 << n)
    return fillings


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece of a document with its sequence and its place there.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Null and empty texts are one end-of-document
    token.  Null and repeated ids are packed like any others.  No rows give no
    rows.  The driver sees one count per length, ``capacity`` numbers at most.
    """
    pieces = saved(pieces_of(docs, vocabulary, capacity, id_col, text_col).withColumn("_row", F.monotonically_increasing_id()))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(histogram, capacity)
    starts = (plan[:, 0] << RANK_BITS) + plan[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, rank = b["length"].to_numpy(), b["rank"].to_numpy()
            _, first, uses, sequence, offset = plan[np.searchsorted(starts, (length << RANK_BITS) + rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:5], pa.array(sequence + (rank - first) // uses), pa.array(offset + (rank - first) % uses * length)],
                [*b.schema.names[:5], "sequence_id", "offset"])

    buckets = 16 + sum(histogram.values()) // 4_000_000
    ranked = numbered(pieces, "length", "_row", "rank", buckets).select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.col("rank").cast("long"))
    kind = ranked.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 4096 tokens."""
    return pack(read_documents(spark, root), tokenizer_file("word_bpe_49k.json"))
