"""Ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from laborstat.llm import word_pairs
from laborstat.llm.word_pairs import KnownWords, Vocabulary, encode_and_decode, read_tokenizer
from tests.llm.builders import documents, prose

ODD = ["", " ", "  a  b ", "ﬁ ①  ½ A b", "a\tb\nc\r\n\x00x\x0b\x0cy\x1cz\x85q\xa0r", "é ́x ΣΑΣ İ",
       "\U0001f600 x\U0001f600", "x<|endoftext|>y <|STARTOFTEXT|> <|startoftext|>", "It's we'LL 'S ''d don't",
       "a" * 3000, "日本語の文章" * 300, "!?" * 500, "1234 5a6 ٣", "\n\n\n", "x y　z"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


def texts() -> list[str]:
    rng = random.Random(3)
    noise = ["".join(rng.choice("abcdeé the ing.,\n 'Σß日😀<0x́|") for _ in range(rng.randrange(300)))
             for _ in range(300)]
    return ODD + noise + [prose(i, 80) for i in range(20)]


def expected(library, text: str) -> tuple[list[int], str]:
    ids = library.encode(text, add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("block_bytes", [2000, word_pairs.BLOCK_BYTES])
def test_equals_library(spark, library, block_bytes):
    rows = documents(spark, list(enumerate(texts())))
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded)
           for r in encode_and_decode(rows, read_tokenizer(), block_bytes).collect()}
    for i, text in enumerate(texts()):
        assert got[i] == expected(library, text), text[:50]


def test_words_are_encoded_once_while_kept(monkeypatch):
    vocabulary, words = Vocabulary(read_tokenizer()), b"one two one three two".split()
    encoded, encode = [], vocabulary.encode
    monkeypatch.setattr(vocabulary, "encode", lambda word: encoded.append(word) or encode(word))
    known = KnownWords(vocabulary)
    ids = known.encode(words) + known.encode(words)
    assert encoded == [b"one", b"two", b"three"]
    monkeypatch.setattr(word_pairs, "KEPT_WORDS", 1)
    assert known.encode(words) * 2 == ids


def test_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (None, None), (3, "")]
    got = encode_and_decode(documents(spark, rows), read_tokenizer()).collect()
    assert sorted((str(r.doc_id), len(r.ids) // 4, r.decoded) for r in got) == [
        ("1", 2, "a</w> b</w>"), ("1", 2, "a</w> b</w>"), ("3", 0, ""), ("None", 0, "")]
    assert encode_and_decode(documents(spark, []), read_tokenizer()).collect() == []
