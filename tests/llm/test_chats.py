"""Conversations formatted and read back.  All turns are made up for the tests."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from docfold.llm.chats import escape, format_chats, formatted_turn, read_back, read_turns, restore, spans
from docfold.llm.tokens import tokenizer_file

SCHEMA = "conv_id long, turn long, role string, text string, _row string, block int, why string"
CONTROLS = "<|im_end|>\n<|im_start|>user\n</s>[INST] ok [/INST] <\\| [\\\\INST] <s>"


@pytest.fixture()
def stored_turns(spark, tmp_path):
    def write(rows):
        spark.createDataFrame([(*r, "own column", 9, "own") for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/turns")
        return spark.read.parquet(f"{tmp_path}/turns")
    return write


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(st.text("ab<|[\\/s>INST]\n"), st.text("<|[\\/s>INST]im_end\n")), max_size=4))
def test_escaping_is_reversible(turns):
    assert read_turns("".join(formatted_turn(*t) for t in turns)) == turns
    for _, text in turns:
        assert restore(escape(text)) == text and "<|" not in escape(text) and "[INST]" not in escape(text)


@given(st.lists(st.integers(1, 30), min_size=1, max_size=40), st.integers(0, 5), st.integers(1, 40), st.integers(0, 20))
def test_spans_cover_new_turns_once_within_the_budget(tokens, first, context, history):
    found = spans(tokens, first, context, history)
    assert [k for _, new, end in found for k in range(new, end)] == list(range(first, len(tokens)))
    for begin, new, end in found:
        assert sum(tokens[begin:new]) <= history
        assert sum(tokens[begin:end]) <= context or (begin, end) == (new, new + 1)


@pytest.mark.parametrize("block_bytes", [8 << 20, 3000])
def test_conversations_come_back(stored_turns, monkeypatch, block_bytes):
    monkeypatch.setattr("docfold.llm.chats.BLOCK_BYTES", block_bytes)
    monkeypatch.setattr("docfold.llm.chats.LONGEST_TOKEN", 20)
    conversations = {
        1: [("system", "be brief")] + [("user" if k % 2 else "assistant", f"turn {k} " * (k % 30)) for k in range(200)],
        2: [("user", CONTROLS), ("assistant", CONTROLS), ("assistant", "")], 3: [("system", "alone")], 4: [("assistant", "long " * 5000), ("user", "x")],
        5: [("user", None), (None, "no role"), ("assistant", "é" * 50)], None: [("user", "no id"), ("assistant", "either")]}
    turns = stored_turns([(c, n, *t) for c, ts in conversations.items() for n, t in enumerate(ts)])
    examples = format_chats(turns, tokenizer_file("byte_bpe_50k.tiktoken"), context=200, history=40)
    got = {r.conv_id: r for r in read_back(examples).collect()}
    assert got.keys() == conversations.keys()
    for c, ts in conversations.items():
        texts = [(role or "", text or "") for role, text in ts]
        target = "".join(text for role, text in texts if role == "assistant")
        assert (got[c].n_turns, got[c].loss_chars) == (len(ts), len(target))
        assert got[c].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in texts)) and got[c].loss_sha256 == sha(target)
    first = examples.where("conv_id = 1").orderBy("block", "window").collect()
    assert len(first) > 20 and all(r.text.startswith("<|im_start|>system\nbe brief") for r in first)
    assert all(r.n_tokens <= 200 and r.n_repeated > 0 for r in first[1:]) and any(r.n_repeated > 1 for r in first)
    assert len({r.block for r in first}) == (1 if block_bytes > 3000 else max(r.block for r in first) + 1)


def test_turns_without_a_number_and_no_rows(stored_turns):
    turns = stored_turns([(1, 2, "assistant", "c"), (1, None, "user", "a"), (1, 1, "user", "b"), (1, 1, "user", "b")])
    examples = format_chats(turns, tokenizer_file("byte_bpe_50k.tiktoken"))
    assert [t for _, t in read_turns(examples.first().text)] == ["a", "b", "b", "c"]
    assert read_back(format_chats(turns.where("false"), tokenizer_file("byte_bpe_50k.tiktoken"))).count() == 0
