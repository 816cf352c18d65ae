"""Encode and decode texts with a SentencePiece byte-pair model, in vectorised merge rounds.

The distinct words of a batch lie as symbols in one flat array.  Each round
finds, for every word at once, the pair of neighbours whose merged piece ranks
best (the leftmost of equals), merges it and compacts the array, until no word
has a pair left.  No piece spans a word boundary, so words are independent and
their ids are kept for later texts.

The model's text normaliser must be the identity with a leading space added;
other models are refused.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from laborstat.sources import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Words of more symbols are merged one by one from a heap: a round costs the
# whole word, so a word needs time in proportion to its length squared.
ROUND_SYMBOLS = 256
# Words whose ids a worker keeps; beyond that it starts afresh.
KEPT_WORDS = 400_000
ROWS_AT_ONCE = 1000
NONE = np.iinfo(np.int64).max

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Pieces:
    """Encoder and decoder for one model."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        self.begin_id, self.end_id = library.bos_id(), library.eos_id()
        names = [library.id_to_piece(i) for i in ids]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in ids]
        if library.encode("a  b ", out_type=str)[:1] != [SPACE + "a"] or any(
                SPACE in name.lstrip(SPACE) for name, other in zip(names, special) if not other):
            raise ValueError("the model normalises texts or has pieces that span words")
        self.bytes_from = next(i for i in ids if library.is_byte(i))
        self.texts = [b"" if library.is_control(i) else b" \xe2\x81\x87 " if library.is_unknown(i)
                      else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.silent = {i for i in ids if library.is_control(i)}
        self.unspaced = {i for i in ids if library.is_unknown(i)}
        # Symbols are numbered as the pieces are; a character that is no piece
        # has its code point, above them.
        self.size = len(names)
        numbers = {name: i for i, name in enumerate(names) if not special[i]}
        self.of_code = np.arange(0x110000, dtype=np.int64) + self.size
        for name, i in numbers.items():
            if len(name) == 1:
                self.of_code[ord(name)] = i
        pairs = {}
        for name, i in numbers.items():
            for cut in range(1, len(name)):
                a, b = (int(self.of_code[ord(part)]) if len(part) == 1 else numbers.get(part)
                        for part in (name[:cut], name[cut:]))
                if a is not None and b is not None:
                    pairs[a << 32 | b] = i
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], dtype=np.int64)
        # A better score gives a lower rank.
        scores = np.array([library.get_score(i) for i in ids])
        order = np.unique(-scores, return_inverse=True)[1]
        self.rank = order[self.merged]
        self.words: dict[str, bytes] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; rank NONE where the two do not merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = self.pairs[at] == pair
        return np.where(found, self.rank[at], NONE), self.merged[at]

    def _merge_rounds(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair remains; ``word`` numbers each symbol's word, ascending."""
        done_symbols, done_words = [symbols[:0]], [word[:0]]
        last = np.append(word[1:] != word[:-1], True)[:len(word)]
        rank, merged = self._look_up(symbols, np.append(symbols[1:], -1)[:len(word)])
        rank[last] = NONE
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            stay = best != NONE
            done_symbols.append(symbols[~stay])
            done_words.append(word[~stay])
            hits = np.flatnonzero(stay & (rank == best))
            hits = hits[np.diff(word[hits], prepend=-1) != 0]  # the leftmost of each word
            symbols[hits] = merged[hits]
            last[hits] = last[hits + 1]
            stay[hits + 1] = False
            hits = np.cumsum(stay)[hits] - 1
            symbols, word, last, rank, merged = (
                values[stay] for values in (symbols, word, last, rank, merged))
            # Only pairs with a merged symbol have changed.
            changed = np.concatenate((hits, hits[hits > 0] - 1))
            ends = changed[last[changed]]
            rank[ends] = NONE
            changed = changed[~last[changed]]
            rank[changed], merged[changed] = self._look_up(symbols[changed], symbols[changed + 1])
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word, best pair first from a heap."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        heap: list[tuple] = []

        def offer(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and after[i] >= 0]
            a = np.array([symbols[i] for i in lefts], dtype=np.int64)
            b = np.array([symbols[after[i]] for i in lefts], dtype=np.int64)
            for i, rank, merged in zip(lefts, *(x.tolist() for x in self._look_up(a, b))):
                if rank != NONE:
                    heapq.heappush(heap, (rank, i, symbols[i], symbols[after[i]], merged))

        offer(list(range(len(symbols) - 1)))
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue  # one of the two has merged since
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer([before[i], i])
        return [symbol for symbol in symbols if symbol >= 0]

    def _learn(self, words: list[str]) -> None:
        """Encode words that were not met before; each stands for itself after one space."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        spelled = "".join([SPACE + word for word in words]).replace(" ", SPACE)
        symbols = self.of_code[np.frombuffer(spelled.encode("utf-32-le"), np.uint32)]
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        number = np.repeat(np.arange(len(words)), lengths)
        short = lengths[number] <= ROUND_SYMBOLS
        merged, of_word = self._merge_rounds(symbols[short], number[short])
        ids = merged.astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(of_word, np.arange(len(words) + 1))).tolist()
        self.words.update(zip(words, map(ids.__getitem__, map(slice, cuts[:-1], cuts[1:]))))
        spelled_out = [(i, merged[cuts[i] // 4:cuts[i + 1] // 4].tolist())
                       for i in np.unique(of_word[merged >= self.size]).tolist()]
        ends = np.cumsum(lengths)
        for i in np.flatnonzero(lengths > ROUND_SYMBOLS).tolist():
            spelled_out.append((i, self._merge_long(symbols[ends[i] - lengths[i]:ends[i]].tolist())))
        for i, numbers in spelled_out:  # characters without a piece become their bytes
            self.words[words[i]] = np.array([
                x for s in numbers for x in (
                    [s] if s < self.size
                    else [self.bytes_from + b for b in chr(s - self.size).encode()])], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids with begin and end id, as little-endian 32-bit numbers."""
        split = []
        for text in texts:
            text = text.replace(SPACE, " ")
            if text.startswith(" ") or "  " in text:  # further spaces belong to the word after them
                split.append([run[1:] for run in re.findall(" +[^ ]*", " " + text)])
            else:
                split.append(text.split(" ") if text else [])
        new = set().union(*split).difference(self.words)
        if len(self.words) > KEPT_WORDS:
            new = set().union(*split)
        if new:
            self._learn(list(new))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin_id, self.end_id))
        return [b"".join([begin, *map(self.words.__getitem__, words), end]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids as :meth:`encode` returns them; begin and end ids have none."""
        numbers = np.frombuffer(ids, "<u4")
        first = next((i for i in numbers.tolist() if i not in self.silent), self.begin_id)
        byte = (numbers >= self.bytes_from) & (numbers < self.bytes_from + 256)
        if not byte.any():
            text = b"".join(map(self.texts.__getitem__, numbers.tolist()))
        else:
            one = [bytes([i]) for i in range(256)]
            table = self.texts[:self.bytes_from] + one + self.texts[self.bytes_from + 256:]
            text = b"".join(map(table.__getitem__, numbers.tolist()))
        text = text.decode("utf-8", "each_byte")
        # The encoder's added space goes; a space that was spelled as a byte stays.
        return text[1:] if self.texts[first][:1] == b" " and first not in self.unspaced else text


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, or the 32k model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_and_decode(documents: DataFrame, model: bytes, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``ids`` (binary, 32 bits each, little-endian) and ``decoded`` of every text.

    One row per input row, repeated and null ids included.  A null text counts
    as empty and has only the begin and end ids.  The columns that ``keep`` names
    follow, all others are ignored.
    """
    rows = documents.select("doc_id", "text", *keep)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # one vocabulary, half a megabyte

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = pieces.encode([text or "" for text in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.binary()),
                     pa.array([pieces.decode(x) for x in ids], pa.string()), *batch.columns[2:]],
                    names=["doc_id", "ids", "decoded", *keep])

    fields = rows.schema.fields
    return rows.mapInArrow(convert, StructType(
        [fields[0], *DataType.fromDDL("ids binary, decoded string").fields, *fields[2:]]))


def run_sentence_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    coded = encode_and_decode(read_table(spark, source_dir, "documents"), read_model())
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
