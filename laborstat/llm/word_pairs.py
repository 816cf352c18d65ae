"""Encode and decode texts with a byte-pair vocabulary, each distinct word once.

White space parts words, and no piece spans it.  Texts lie in blocks.  A block
sends its distinct words, once each, to buckets; a bucket encodes each distinct
word of the whole corpus once and answers every block that asked.  The ids then
take the places of the words, and a lookup by id turns them back into pieces.

There are as many buckets at every size of the corpus, so what is sent grows
with the number of blocks, not with its square.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laborstat.llm.arrays import raw_texts
from laborstat.llm.corpus import block_count
from laborstat.sources import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
BLOCK_BYTES = 24 << 20
BUCKETS = 1024
# Words whose ids a bucket keeps at hand; beyond that it starts afresh.
KEPT_WORDS = 1_000_000
# Texts whose ids and pieces are made at a time.
TEXTS_AT_ONCE = 1000


class Vocabulary:
    """Encoder of single words, and the pieces by id, for one tokenizer file."""

    def __init__(self, definition: str):
        parsed, library = json.loads(definition), Tokenizer.from_str(definition)
        if parsed["model"]["type"] != "BPE" or parsed["decoder"] or parsed["post_processor"]:
            raise ValueError("the tokenizer is no plain byte-pair model")
        self._normalized = library.normalizer.normalize_str
        self._parted = library.pre_tokenizer.pre_tokenize_str
        self._numbers = parsed["model"]["vocab"]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(parsed["model"]["merges"])}
        self._word_end = parsed["model"]["end_of_word_suffix"] or ""
        self._special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self._apart = re.compile(f"({'|'.join(map(re.escape, self._special)) or '(?!)'})")
        self._pieces = {i: piece.encode() for piece, i in (self._numbers | self._special).items()}
        self._merged = lru_cache(1 << 16)(self._merge)

    def _merge(self, part: str) -> list[int]:
        """Join neighbours, the best-ranked pair first and the leftmost of equals, until none is left."""
        symbols = [*part[:-1], part[-1] + self._word_end]
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        heap = [(self._ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if pair in self._ranks]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue  # one of the two has merged since
            symbols[i], symbols[j], after[i] = left + right, "", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 <= b and (rank := self._ranks.get((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(heap, (rank, a, symbols[a], symbols[b]))
        return [self._numbers[symbol] for symbol in symbols if symbol]

    def encode(self, word: bytes) -> bytes:
        """The ids of one word, as little-endian 32-bit numbers."""
        ids: list[int] = []
        for i, text in enumerate(self._apart.split(word.decode())):
            if i % 2:
                ids.append(self._special[text])
            elif text:
                for part, _ in self._parted(self._normalized(text)):
                    ids += self._merged(part)
        return np.array(ids, "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The pieces of a text's ids, with a space between them."""
        return b" ".join(map(self._pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class KnownWords:
    """The ids of a bucket's words, so that each is encoded once."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids: dict[bytes, bytes] = {}

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word."""
        if len(self.ids) > KEPT_WORDS:
            self.ids.clear()
        for word in words:
            if word not in self.ids:
                self.ids[word] = self.vocabulary.encode(word)
        return [self.ids[word] for word in words]


@lru_cache(1)
def _vocabulary(definition: str) -> Vocabulary:
    """One vocabulary for all groups that a worker process gets."""
    return Vocabulary(definition)


def _filed(texts: Iterable[bytes]) -> list[list[bytes]]:
    """The distinct words of texts, in a fixed order, under their buckets.

    Words with the same first half share a bucket, so that its lists compress well.
    """
    words: set[bytes] = set()
    for text in texts:
        words.update(text.split())
    filed: list[list[bytes]] = [[] for _ in range(BUCKETS)]
    for word in sorted(words):
        filed[zlib.crc32(word[:len(word) // 2]) % BUCKETS].append(word)
    return filed


def _ask(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block's distinct words for every bucket."""
    filed = _filed(text for batch in batches for text in raw_texts(batch["text"]))
    asked = [bucket for bucket, words in enumerate(filed) if words]
    yield pa.RecordBatch.from_pydict({
        "block": pa.array([key[0].as_py()] * len(asked), pa.int32()),
        "bucket": pa.array(asked, pa.int32()),
        "words": pa.array([zlib.compress(b"\n".join(filed[b]), 1) for b in asked], pa.binary())})


def _answer(shared):
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each list of words, how long their ids are and the ids."""
        known = KnownWords(_vocabulary(shared.value))
        for batch in batches:
            answers = []
            for words in batch["words"].to_pylist():
                ids = known.encode(zlib.decompress(words).split(b"\n"))
                lengths = np.fromiter(map(len, ids), "<u4", len(ids)).tobytes()
                answers.append(zlib.compress(lengths + b"".join(ids), 1))
            yield pa.RecordBatch.from_pydict({
                "block": batch["block"], "bucket": batch["bucket"],
                "ids": pa.array(answers, pa.binary())})
    return answer


def _place(shared):
    def place(key: tuple[pa.Scalar, ...], texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Put the ids in the places of a block's words, and look up their pieces."""
        vocabulary, raw, ids = _vocabulary(shared.value), raw_texts(texts["text"]), {}
        filed = _filed(raw)
        for bucket, answer in zip(answers["bucket"].to_pylist(), answers["ids"]):
            words, data = filed[bucket], zlib.decompress(answer.as_py())
            ends = 4 * len(words) + np.cumsum(np.frombuffer(data, "<u4", len(words)))
            cuts = [4 * len(words), *ends.tolist()]
            ids.update(zip(words, map(data.__getitem__, map(slice, cuts[:-1], cuts[1:]))))
        del filed
        parts = []
        for low in range(0, len(raw), TEXTS_AT_ONCE):
            coded = [b"".join(map(ids.__getitem__, text.split())) for text in raw[low:low + TEXTS_AT_ONCE]]
            parts.append(pa.table({
                "doc_id": texts["doc_id"][low:low + TEXTS_AT_ONCE], "ids": pa.array(coded, pa.binary()),
                "decoded": pa.array([vocabulary.decode(x) for x in coded], pa.string())}))
        return pa.concat_tables(parts)
    return place


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(documents: DataFrame, tokenizer: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``ids`` (binary, 32 bits each, little-endian) and ``decoded`` of every text.

    One row per input row, repeated and null ids included.  A null text counts
    as empty and has no ids.  Other columns are ignored.  ``decoded`` holds the
    pieces with a space between them; markers such as ``<|endoftext|>`` in a
    text are single ids.
    """
    rows = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary, two megabytes
    blocks = F.lit(block_count(rows, block_bytes))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), blocks).cast("int"))
    answers = (placed.groupBy("block").applyInArrow(_ask, "block int, bucket int, words binary")
               .groupBy("bucket").applyInArrow(_answer(shared), "block int, bucket int, ids binary"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _place(shared), f"doc_id {id_type}, ids binary, decoded string")


def run_word_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    coded = encode_and_decode(read_table(spark, source_dir, "documents"), read_tokenizer())
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
