"""Sharding, packing and training order.  All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from docfold.llm.packing import pack, packing_plan
from docfold.llm.rows import tag_rows
from docfold.llm.sharding import _with_groups, balanced_shards
from docfold.llm.token_shards import feistel, read_training_order, write_training_order
from docfold.llm.tokens import WordEncoder, byte_encoder, tokenizer_file


def test_word_encoder_equals_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    whole, fast, rng = Tokenizer.from_file(path), WordEncoder(path), random.Random(2)
    letters = "abcxyzÉéßñΣςİK 's'll'd0123½²_\t\n\r\x1c\x85  ́あア😀</w><|endoftext|>.,!?ABCTHE"
    letters = [*letters, "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 60)))
        assert fast.encode(text) == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_is_whole_and_tight(stored_docs):
    rng = random.Random(3)
    rows = [(k, "word " * rng.randint(0, 90)) for k in range(200)] + [(200, None), (201, "long " * 500), (None, "x"), (5, "again")]
    got = pack(stored_docs(rows), tokenizer_file("word_bpe_49k.json"), 100).toPandas()
    assert got[got.doc_id == 201].length.tolist() == [100] * 5 + [1] or set(got[got.doc_id == 201].length) == {100, 1}
    for _, bin in got.sort_values("offset").groupby("sequence_id"):
        assert bin.offset.tolist() == [0, *bin.length.cumsum()[:-1]] and bin.length.sum() <= 100
    room = []  # no worse than best fit, longest first
    for n in sorted(got.length, reverse=True):
        fits = [k for k, r in enumerate(room) if r >= n]
        if not fits:
            room.append(100)
            fits = [len(room) - 1]
        room[min(fits, key=room.__getitem__)] -= n
    assert got.sequence_id.nunique() <= len(room)


def test_plan_uses_every_piece_once():
    plan = packing_plan({60: 5, 50: 4, 40: 3, 10: 9}, 100)
    assert packing_plan({}, 100).shape == (0, 5)
    assert set(plan[:, 0]) == {60, 50, 40, 10} and plan[:, 3].max() + 1 <= 8


def plain_best_fit(histogram, capacity):
    """The number of sequences that best fit needs, one piece at a time."""
    room = Counter()
    for n in sorted(histogram, reverse=True):
        for _ in range(histogram[n]):
            left = min((r for r in room if r >= n and room[r]), default=None)
            if left is not None:
                room[left] -= 1
            room[(capacity if left is None else left) - n] += 1
    return sum(room.values())


def test_many_short_pieces_share_sequences():
    assert packing_plan({1: 20_000}, 4096)[:, 3].max() + 1 == 5 and packing_plan({1: 3000, 2: 10}, 4096)[:, 3].max() == 0
    rng = random.Random(6)
    for capacity in (50, 1000, 4096):
        for _ in range(8):
            mix = {min(capacity, rng.randint(1, rng.choice([5, 40, capacity]))): rng.randint(1, 300) for _ in range(rng.randint(1, 60))}
            plan, places = packing_plan(mix, capacity), Counter()
            ends = {n: c for n, c in mix.items()}
            for n, first, uses, sequence, offset in plan[::-1].tolist():
                copies = (ends[n] - first) // uses
                ends[n] = first
                for k in range(copies):
                    places.update((sequence + k, offset + at) for at in range(0, n * uses, n))
                    assert offset + n * uses <= capacity
            assert not any(ends.values()) and sum(places.values()) == len(places) == sum(mix.values())
            assert len({sequence for sequence, _ in places}) <= plain_best_fit(mix, capacity)


def test_shards_are_even_and_keep_groups(spark, stored_docs):
    rows = [(k, f"group {k // 3}" if k < 60 else f"text {k}") for k in range(203)]
    docs = tag_rows(stored_docs(rows, schema="doc_id long, text string, note string")).selectExpr("_row", "text", "xxhash64(text) link")
    got = balanced_shards(docs).toPandas()
    assert sorted(got.shard.value_counts()) == [25] * 5 + [26] * 3
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert (got[got.text.str.startswith("group")].groupby("text").shard.nunique() > 1).sum() <= 4
    one = balanced_shards(docs.selectExpr("_row", "text", "1L link")).toPandas()
    assert sorted(one.shard.value_counts()) == [25] * 5 + [26] * 3
    assert balanced_shards(docs.limit(0)).count() == 0


@pytest.mark.parametrize("records", [100_000, 60])
def test_training_order_round_trip(spark, stored_docs, tmp_path, monkeypatch, records):
    monkeypatch.setattr("docfold.llm.token_shards.FILE_RECORDS", records)
    rows = [(k, "some words \n and é " * (k * 7 % 90)) for k in range(50)] + [(50, None), (None, "no id")]
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    write_training_order(stored_docs(rows), vocabulary, str(tmp_path / "out"))
    got = read_training_order(spark, str(tmp_path / "out")).toPandas().sort_values("slot")
    assert got.slot.tolist() == list(range(len(got)))
    codec = byte_encoder(vocabulary)
    for (doc_id, text) in rows[:50]:
        parts = got[got.doc_id == doc_id].sort_values("piece")
        ids = [i for data, n in zip(parts.ids, parts.n_tokens) for i in np.frombuffer(data, "<u2")[:n].tolist()]
        assert codec.decode(ids[:-1]) == text
    assert got.doc_id.tolist() != sorted(got.doc_id.tolist())
    late = read_training_order(spark, str(tmp_path / "out"), first_slot=20)
    assert sorted(r.slot for r in late.collect()) == list(range(20, len(got)))


def test_no_documents_have_no_training_order(spark, stored_docs, tmp_path):
    docs = stored_docs([(1, "x"), (1, "x")])
    write_training_order(docs.where("false"), tokenizer_file("byte_bpe_50k.tiktoken"), str(tmp_path / "none"))
    assert read_training_order(spark, str(tmp_path / "none")).count() == 0
    write_training_order(docs, tokenizer_file("byte_bpe_50k.tiktoken"), str(tmp_path / "two"))
    assert [r.slot for r in read_training_order(spark, str(tmp_path / "two")).collect()] == [0, 1]


def test_feistel_is_a_permutation():
    for size in (1, 2, 3, 100, 4097):
        assert sorted(feistel(np.arange(size), size, 9)) == list(range(size))


def test_large_groups_are_joined_where_their_rows_are(spark, monkeypatch):
    monkeypatch.setattr("docfold.llm.sharding.HEAVY", 1)
    links = [7] * 100 + [k // 2 for k in range(20, 120)] + [None, 5000]
    rows = spark.createDataFrame(list(enumerate(links)), "_row long, link long")
    groups = rows.where("link < 5000").groupBy("link").count().withColumnRenamed("count", "members")
    got = _with_groups(rows, groups)
    assert sorted((r._row, r.members) for r in got.collect()) == [(k, links.count(x)) for k, x in enumerate(links) if x not in (None, 5000)]
