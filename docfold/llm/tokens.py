"""Fast, exact tokenization for two kinds of public vocabulary file."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WIDE_SPACE = "\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SPACE = f"\\t-\\r \\x85\\xa0{WIDE_SPACE}"
NUMBERS = "0-9\\xb2\\xb3\\xb9\\xbc-\\xbe"


def byte_encoder(path: str) -> tiktoken.Encoding:
    """The lossless byte-level encoder of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})


class WordEncoder:
    """BPE with word ends: lower case, white space dropped.

    The vocabulary marks the last character of a word.  Here one space follows
    every word instead, so that the faster byte-level encoder applies the same
    merges.  Words with letters beyond the Latin ones, and texts that hold a
    special token, go to the vocabulary's own library.
    """

    # Below code point 592: runs without letters or spaces, and what such a run holds.
    runs = re.compile("[\\x00-\\x1f!-@\\[-`{-\\xa9\\xab-\\xb4\\xb6-\\xb9\\xbb-\\xbf\\xd7\\xf7]+(?:(?<=')(?:s|t|re|ve|m|ll|d))?")
    marks = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{NUMBERS}]|(?:[^\\w{SPACE}]|_)+|[{SPACE}]")
    wide = re.compile("[^\\x00-\\u012f\\u0131-\\u024f]")
    wide_space = re.compile(f"[{WIDE_SPACE}]")
    wide_words = re.compile(f"([^{SPACE}]*{wide.pattern}[^{SPACE}]*)")

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocab = content["model"]["vocab"]
        special = [re.escape(t["content"]) for t in content.get("added_tokens", [])]
        self.special = re.compile("|".join(special) or "(?!)", re.IGNORECASE)
        letters = byte_letters()
        ranks = {}
        for token, rank in vocab.items():
            end = token.endswith("</w>") and len(token) > 4
            word = token[:-4] if end else token
            if all(c in letters for c in word) and not word.startswith("<|"):
                ranks.setdefault(bytes(letters[c] for c in word) + b" " * end, rank)
        self.codec = tiktoken.Encoding("words", pat_str=r"\S+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if self.special.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        if not self.wide.search(text):
            return self._plain(text)
        # Plain text and words with other letters take turns.
        parts = self.wide_words.split(self.wide_space.sub(" ", text))
        ids = self._plain(parts[0])
        for other, plain in zip(parts[1::2], parts[2::2]):
            ids += self.whole.encode(other, add_special_tokens=False).ids + self._plain(plain)
        return ids

    def _plain(self, text: str) -> list[int]:
        return self.codec.encode_ordinary(self.runs.sub(_spaced, text.lower()) + " ")


def _spaced(run: re.Match) -> str:
    return _spaced_run(run[0])


@lru_cache(1 << 14)
def _spaced_run(run: str) -> str:
    return WordEncoder.marks.sub(r" \g<0> ", run)


def byte_letters() -> dict[str, int]:
    """The byte for which each printable character stands in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; those from code point 256 on stand for the other bytes.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
