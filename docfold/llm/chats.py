"""Format conversations as training examples of a bounded length.

Every turn is marked by control strings, and anything in a text that looks like
one is escaped so that it can be restored.  A conversation that exceeds the
token budget becomes several examples, cut between turns.  Prefix sums of turn
tokens say where: an example repeats the system turn and a limited number of
tokens of the turns before it, then goes on with as many new turns as fit.
Only new assistant turns are targets, so each is learned from once.

Conversations are split into blocks of a bounded size before any task sees
them as a whole.  A block also gets the system turn and the last turns before
it, so its examples have the same context as others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.rows import row_list, running_totals, slices, tag_rows, text_or_empty
from docfold.llm.tokens import byte_encoder

CONTEXT_TOKENS = 4096
HISTORY_TOKENS = 1024
BLOCK_BYTES = 8 << 20
LONGEST_TOKEN = 128  # bytes
START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
MARKS = 3  # tokens of the control strings and line breaks around a turn
# The beginnings of control strings, these and those of other usual templates; a backslash after the first character breaks them.
CONTROL = re.compile(r"([<\[]\\*)(?=\||/?s>|/?INST\])")
BROKEN = re.compile(r"([<\[]\\*)\\(?=\||/?s>|/?INST\])")
OWN, EARLIER, SYSTEM = range(3)  # why a turn is in a block
EXAMPLE = "block int, window int, text string, targets array<struct<start:int,end:int>>, n_repeated int, n_tokens int, whole boolean"
EXAMPLE_FIELDS = [("block", pa.int32()), ("window", pa.int32()), ("text", pa.string()),
                  ("targets", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                  ("n_repeated", pa.int32()), ("n_tokens", pa.int32()), ("whole", pa.bool_())]
# Parts of conversations on their way into digests; ``done`` marks those that hold the digests themselves.
PIECE = "block int, window int, n_turns long, turns string, n_target long, target string, n_chars long, done boolean"
PIECE_FIELDS = [("block", pa.int32()), ("window", pa.int32()), ("n_turns", pa.int64()), ("turns", pa.string()),
                ("n_target", pa.int64()), ("target", pa.string()), ("n_chars", pa.int64()), ("done", pa.bool_())]


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\", text)


def restore(text: str) -> str:
    return BROKEN.sub(r"\1", text)


def formatted_turn(role: str, text: str) -> str:
    return f"{START}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n{escape(text)}{END}\n"


def read_turns(example: str) -> list[tuple[str, str]]:
    """The roles and texts of an example, as they were."""
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], restore(role)), restore(text)) for role, text in TURN.findall(example)]


def spans(tokens: list[int], first: int, context: int, history: int) -> list[tuple[int, int, int]]:
    """Cut turns into examples ``(begin, new, end)``: turns from ``begin`` on, those from ``new`` on for the first time.

    Turns before ``first`` are history only.  A turn longer than ``context`` has an example of its own.
    """
    upto = np.concatenate([[0], np.cumsum(tokens, dtype=np.int64)])
    found, new = [], first
    while new < len(tokens):
        room = max(0, min(history, context - tokens[new]))
        begin = int(np.searchsorted(upto, upto[new] - room))
        end = max(new + 1, int(np.searchsorted(upto, upto[begin] + context, "right")) - 1)
        found.append((begin, new, end))
        new = end
    return found


def _examples(rows: list[dict], codec, context: int, history: int) -> Iterator[tuple]:
    """The examples of one block, whose turns come in order."""
    turns = [(formatted_turn(r["role"], r["text"]), len(codec.encode_ordinary(f"{r['role']}{r['text']}")) + MARKS) for r in rows]
    head = 1 if rows[0]["why"] == SYSTEM or rows[0]["block"] == 0 and rows[0]["role"] == "system" else 0
    system, spent = (turns[0][0], turns[0][1]) if head else ("", 0)
    first = sum(r["why"] != OWN for r in rows[head:])
    cuts = spans([n for _, n in turns[head:]], first, max(1, context - spent), history)
    if not cuts and rows[0]["why"] == OWN:
        cuts = [(0, 0, 0)]  # nothing but a system turn
    for window, (begin, new, end) in enumerate(cuts):
        parts, at, targets = [system], len(system), []
        for k in range(head + begin, head + end):
            text = turns[k][0]
            if k >= head + new and rows[k]["role"] == "assistant":
                start = at + text.index("\n") + 1
                targets.append({"start": start, "end": at + len(text) - len(END) - 1})
            parts.append(text)
            at += len(text)
        repeated = new - begin + (head if window or rows[0]["why"] == SYSTEM else 0)
        yield (rows[0]["conv_id"], rows[0]["block"], window, "".join(parts), targets, repeated, spent + sum(n for _, n in turns[head + begin:head + end]), rows[0]["whole"])


def format_chats(turns: DataFrame, vocabulary: str, context: int = CONTEXT_TOKENS, history: int = HISTORY_TOKENS,
                 id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows ``(conv_id, block, window, text, targets, n_repeated, n_tokens, whole)``, one for each example.

    ``turns`` is a stored table with one row for each turn.  ``targets`` are the
    ranges of characters to learn from, ``n_repeated`` says how many turns at the
    start earlier examples have too, and ``whole`` tells conversations of one block.
    Examples of a conversation are ordered by block and window.  A system
    turn counts as such where it comes first.  Null texts and roles count as empty;
    turns without a number come first, and turns of the same number stand in the
    order of the table.  Rows without an id are one conversation.  No rows give no rows.
    """
    rows = tag_rows(turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), text_or_empty(role_col).alias("role"),
                                 text_or_empty(text_col).alias("text")), "_row")
    kind = rows.schema["conv_id"].dataType.simpleString()
    placed = rows.join(_places(rows, history * LONGEST_TOKEN), "_row", "left").select(
        "conv_id", F.coalesce("block", F.lit(0)).alias("block"), "turn", "_row", "role", "text",
        F.coalesce("why", F.lit(OWN)).alias("why"), F.col("block").isNull().alias("whole"))
    placed = placed.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "_row").drop("turn", "_row")

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, held = byte_encoder(vocabulary), []

        def examples(rows: Iterator[dict]) -> Iterator[tuple]:
            for row in rows:
                if held and (row["conv_id"], row["block"]) != (held[0]["conv_id"], held[0]["block"]):
                    yield from _examples(held, codec, context, history)
                    held.clear()
                held.append(row)
            if held:
                yield from _examples(held, codec, context, history)

        yield from _batches(batches, examples, EXAMPLE_FIELDS)

    return placed.mapInArrow(convert, f"conv_id {kind}, {EXAMPLE}")


def _places(rows: DataFrame, reach: int) -> DataFrame:
    """Rows ``(_row, block, why)`` for the turns of conversations that exceed a block.

    A turn is in the block in which it starts, and in the next one if that begins within
    ``reach`` bytes.  The system turn is in all blocks.
    """
    sized = rows.select("_row", F.struct("conv_id").alias("conv"), "turn", (F.col("role") == "system").alias("system"),
                        (F.octet_length("text") + F.octet_length("role") + 1).alias("size"))
    long = row_list(sized.groupBy("conv").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > BLOCK_BYTES).select("conv"))
    summed = running_totals(sized.join(long, "conv", "left_semi"), "conv", ["turn", "_row"], F.col("size"))
    block, system = F.expr(f"before div {BLOCK_BYTES}"), (F.col("before") == 0) & F.col("system")
    last = F.when(system, F.expr(f"(total - 1) div {BLOCK_BYTES}")).otherwise(F.expr(f"(before + {reach}) div {BLOCK_BYTES}"))
    why = F.when(F.col("b") == block, OWN).when(system, SYSTEM).otherwise(EARLIER)
    places = summed.withColumn("b", F.explode(F.sequence(block, F.greatest(last, block))))
    return row_list(places.select("_row", F.col("b").cast("int").alias("block"), why.alias("why")))


def _batches(batches: Iterable[pa.RecordBatch], convert, fields: list) -> Iterator[pa.RecordBatch]:
    """Turn the rows of all batches, as one stream, into rows that begin with the same id and go on with ``fields``."""
    parts = slices(batches)
    first = next(parts, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field("conv_id"), *fields])
    made = convert(row for part in chain([first], parts) for row in part.to_pylist())
    while rows := list(islice(made, 256)):
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


@dataclass
class Digest:
    """What a conversation's examples hold, read piece by piece."""

    n_turns: int = 0
    n_target: int = 0
    n_chars: int = 0
    turns: "hashlib._Hash" = field(default_factory=hashlib.sha256)
    target: "hashlib._Hash" = field(default_factory=hashlib.sha256)

    def add(self, n_turns: int, turns: str, target: str, n_chars: int) -> None:
        self.n_turns += n_turns
        self.n_target += len(target)
        self.n_chars += n_chars
        self.turns.update(turns.encode())
        self.target.update(target.encode())


def read_back(examples: DataFrame) -> DataFrame:
    """Restore conversations from the result of ``format_chats`` and sum them up, one row for each.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line break, text and line
    break of every turn), ``loss_chars`` and ``loss_sha256`` (over all targets) and
    ``formatted_chars``.  Conversations of one block are read where they were
    made; only the texts of longer ones move.
    """
    schema = f"conv_id {examples.schema['conv_id'].dataType.simpleString()}, {PIECE}"

    def result(conv_id, d: Digest) -> tuple:
        return conv_id, 0, 0, d.n_turns, d.turns.hexdigest(), d.n_target, d.target.hexdigest(), d.n_chars, True

    def piece(x: dict) -> tuple:
        turns = "".join(f"{role}\n{text}\n" for role, text in read_turns(x["text"])[x["n_repeated"]:])
        target = "".join(restore(x["text"][t["start"]:t["end"]]) for t in x["targets"])
        return (x["conv_id"], x["block"], x["window"], len(TURN.findall(x["text"])) - x["n_repeated"], turns, len(target), target, len(x["text"]), False)

    def gather(rows: Iterator[tuple[tuple, bool]]) -> Iterator[tuple]:
        """Sum up neighbouring pieces of a conversation; those marked otherwise pass."""
        now, sums = None, None
        for row, joined in rows:
            if sums and (not joined or row[0] != now):
                yield result(now, sums)
                sums = None
            if not joined:
                yield row
                continue
            now, sums = row[0], sums or Digest()
            sums.add(row[3], row[4], row[6], row[7])
        if sums:
            yield result(now, sums)

    def first_pass(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(batches, lambda rows: gather((piece(x), x["whole"]) for x in rows), PIECE_FIELDS)

    def last_pass(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(batches, lambda rows: gather((tuple(x.values()), not x["done"]) for x in rows), PIECE_FIELDS)

    moved = examples.mapInArrow(first_pass, schema).repartition("conv_id").sortWithinPartitions("conv_id", "block", "window")
    return moved.mapInArrow(last_pass, schema).select(
        "conv_id", "n_turns", F.col("turns").alias("turns_sha256"), F.col("n_target").alias("loss_chars"),
        F.col("target").alias("loss_sha256"), F.col("n_chars").alias("formatted_chars"))
