"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

The next word is predicted in steps.  Words are numbered by falling frequency,
and the words whose number plus one has equally many binary digits form a
class.  The first steps choose the class, the others the word inside it, each
by a softmax over two halves of what is left.  So every training word has a
chance that depends on its context, at a cost that grows with the logarithm of
its rank.  Each step sums hashed features of the words before: the last word,
the last two together, and a skip feature (only the second word back).

The model is split by the last word: each share of the contexts has weights of
its own, trained and used in one task on the tokens that follow them.  There
are as many shares as blocks of text, so the weights grow with the corpus and
are never gathered.  What follows a very frequent word is dealt to several
shares by block.  Every training token is used; equal ones in equal contexts
make one update that counts as many times.

Texts are split into words once.  From then on a block of texts is a list of
numbers, stored so that a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.llm import arrays
from laborstat.llm.corpus import BLOCK_BYTES, block_count, keyed
from laborstat.session import work_path
from laborstat.sources import read_table

# Hashed weights of one part of a share, as a power of two: few enough to stay in a processor's cache.
WEIGHT_BITS = 15
# Training tokens that one part is meant for.
PART_TOKENS = 1 << 12
RATE = np.float32(0.2)
BATCH_EVENTS = 1 << 12
# Steps whose odds by frequency alone are tabled, as a power of two; later ones start even.
TABLED_BITS = 16
# Part of each chance that follows from the word's frequency alone.
PLAIN = 0.05
# Tokens after one word that go to the same share.
SHARE_TOKENS = 1 << 16
# Log10 chances travel as whole multiples of this.
LOG_UNIT = 1 / 1024
END = arrays.spread(np.array([1], np.uint64))[0]
TOTALS = -1
# Ranks at which the buckets report how many tokens their most frequent words make up.
RANKS = np.unique((1.1 ** np.arange(300)).astype(np.int64))


@dataclass
class Vocabulary:
    """How the word numbers are grouped; its size does not depend on the corpus."""

    tokens: int              # N and V of the training texts
    distinct: int
    unknown: int             # the number that all words unknown in training share
    ids: np.ndarray          # at these numbers ...
    mass: np.ndarray         # ... so many tokens have a lower one

    def __post_init__(self):
        self.class_bits = (self.unknown + 1).bit_length().bit_length()
        node = np.arange(1, 1 << TABLED_BITS)
        depth = np.frexp(node.astype(float))[1] - 1
        low, middle, high = (self._first(2 * node + k, depth + 1) for k in (0, 1, 2))
        left, right = self._between(low, middle), self._between(middle, high)
        odds = np.log((right + 1e-3) / (left + 1e-3))
        odds[(middle > self.unknown) & (low <= self.unknown)] = -40  # no word is there
        self.odds = np.concatenate(([0], odds, [0])).astype(np.float32)

    def _first(self, node: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The lowest word number below a node so many steps from the root, or below the next one."""
        place = node - (1 << depth)
        missing = np.maximum(self.class_bits - depth, 0)
        inner = np.maximum(depth - self.class_bits, 0)
        # A place after the last one of its class is the first of the next class.
        of_class = np.where(inner > 0, np.maximum(place - 1, 0) >> inner, place << missing)
        offset = np.where(inner > 0, place - (of_class << inner), 0)
        return 2.0 ** of_class * (1 + offset / 2.0 ** inner) - 1

    def _between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.interp(high, self.ids, self.mass) - np.interp(low, self.ids, self.mass)

    def plain(self, ids: np.ndarray) -> np.ndarray:
        """The chance of each word by its frequency alone."""
        at = np.clip(np.searchsorted(self.ids, ids, side="right"), 1, len(self.ids) - 1)
        return ((self.mass[at] - self.mass[at - 1]) / (self.ids[at] - self.ids[at - 1])
                / self.mass[-1])

    def steps(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """How many steps lead to each word, and for all steps in turn: the node and the half taken."""
        inner = np.frexp((ids + 1).astype(float))[1].astype(np.int64) - 1
        path = (((1 << self.class_bits) + inner) << inner) + ids + 1 - (1 << inner)
        kind = np.uint32 if int(path.max(initial=0)) < 1 << 32 else np.uint64
        count = inner + self.class_bits
        left = np.repeat(np.cumsum(count) - 1, count) - np.arange(count.sum())
        node = np.repeat(path.astype(kind), count) >> left.astype(kind)
        return count, node >> kind(1), (node & kind(1)).astype(np.float32)


class Tokens:
    """Hashes of the tokens of some texts: lower-cased words, and one end token a text."""

    def __init__(self, column: pa.ChunkedArray | pa.Array):
        data, starts = arrays.laid_out([text.lower() for text in arrays.raw_texts(column)])
        begin, end = arrays.word_spans(data, starts[-1])
        first = np.searchsorted(begin, starts)
        texts = len(starts) - 1
        self.count = np.diff(first) + 1
        self.text = np.repeat(np.arange(texts), self.count)
        ends = np.cumsum(self.count) - 1
        self.hashes = np.full(len(begin) + texts, END)
        is_word = np.ones(len(self.hashes), bool)
        is_word[ends] = False
        self.hashes[is_word] = arrays.word_hashes(data, begin, end)
        self.position = np.arange(len(self.hashes)) - np.repeat(ends - self.count + 1, self.count)


def words_before(position: np.ndarray, numbers: np.ndarray, missing: int) -> np.ndarray:
    """The numbers of the last and the second word before each token."""
    out = np.full((2, len(numbers)), missing)
    for k in (1, 2):
        out[k - 1, k:] = np.where(position[k:] >= k, numbers[:-k], missing)
    return out


def contexts(back: np.ndarray) -> np.ndarray:
    """The features of each token: hashes of the last word, the last two, and the second alone."""
    one, two = (arrays.spread(x.astype(np.uint64) + arrays.SPREAD[k]) for k, x in enumerate(back))
    both = arrays.spread(one * arrays.SPREAD[0] + two)
    return (np.stack([one, both, two]) >> np.uint64(32)).astype(np.uint32)


class Share:
    """The weights for one part of the contexts."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.weights = np.zeros(1 << WEIGHT_BITS, np.float32)
        self.squares = np.ones_like(self.weights)

    def _steps(self, features: np.ndarray, ids: np.ndarray) -> tuple:
        """All steps to the words: their weights' places, the half taken and the log odds of the second."""
        count, node, half = self.vocabulary.steps(ids)
        odds = self.vocabulary.odds.take(np.minimum(node, len(self.vocabulary.odds) - 1).astype(np.int64), mode="clip")
        mixed = (node * node.dtype.type(0x9E3779B1)).astype(np.uint32)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77)
        mixed ^= mixed >> np.uint32(13)
        places = [((np.repeat(feature, count) + mixed) >> np.uint32(32 - WEIGHT_BITS)).astype(np.int64)
                  for feature in features]
        for place in places:
            odds += self.weights.take(place, mode="clip")
        return count, places, half, np.clip(odds, -60, 60, out=odds)

    def train(self, features: np.ndarray, ids: np.ndarray, times: np.ndarray) -> None:
        """One adaptive gradient step for each step of the prediction; an event counts ``times``."""
        count, places, half, odds = self._steps(features, ids)
        slope = half - 1 / (1 + np.exp(-odds))
        weight = np.repeat(times.astype(np.float32), count)
        squares = weight * slope * slope
        slope *= RATE * weight
        for place in places:
            np.add.at(self.squares, place, squares)
        for place in places:
            np.add.at(self.weights, place, slope / np.sqrt(self.squares.take(place, mode="clip")))

    def chances(self, features: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The chance of each token, given its features."""
        count, _, half, odds = self._steps(features, ids)
        taken = 1 / (1 + np.exp(odds * (1 - 2 * half)))
        chance = np.multiply.reduceat(taken, np.cumsum(count) - count, dtype=float)
        return (1 - PLAIN) * chance + PLAIN * self.vocabulary.plain(ids)


def learned_logs(vocabulary: Vocabulary, back: np.ndarray, ids: np.ndarray,
                 trains: np.ndarray) -> np.ndarray:
    """Train on the tokens that ``trains`` marks, and return the log10 chance of every token."""
    features = contexts(back)
    event = arrays.spread(features[1] + (ids.astype(np.uint64) << np.uint64(32)))
    # Parts are told apart by the last word, so the events of one follow each other.
    parts = max(1, len(ids) // PART_TOKENS)
    part = ((features[0].astype(np.uint64) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
    _, first, number = np.unique(event, return_index=True, return_inverse=True)
    times = np.bincount(number, trains, len(first))
    mixed = np.argsort(part[first], kind="stable")  # by hash inside a part, so in no order of the texts
    cuts = np.searchsorted(part[first][mixed], np.arange(parts + 1))
    logs = np.zeros(len(first), np.float32)
    for low, high in zip(cuts[:-1], cuts[1:]):
        share, events = Share(vocabulary), mixed[low:high]
        used = events[times[events] > 0]
        size = min(BATCH_EVENTS, max(256, len(used) // 64))
        for at in range(0, len(used), size):
            some = used[at:at + size]
            share.train(features[:, first[some]], ids[first[some]], times[some])
        for at in range(0, len(events), BATCH_EVENTS):
            some = events[at:at + BATCH_EVENTS]
            logs[some] = np.log10(share.chances(features[:, first[some]], ids[first[some]]))
    return logs[number]


def _planes(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, all lowest bytes first: the high ones are zero and compress to nothing."""
    planes = np.ascontiguousarray(numbers.astype("<i8").reshape(-1).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _numbers(data: bytes, count: int) -> np.ndarray:
    """Inverse of :func:`_planes`."""
    planes = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def _slices(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``block_bytes`` of text; a longer text is a run of its own."""
    ends = np.cumsum([len(text) for text in arrays.raw_texts(batch["text"])])
    low = 0
    while low < batch.num_rows:
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        yield batch.slice(low, high - low)
        low = high


def _split(buckets: int, block_bytes: int) -> Callable:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block of texts its tokens as places in its list of distinct ones, and that list by bucket."""
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in _slices(batch, block_bytes):
                tokens = Tokens(texts["text"])
                held_out = texts["held_out"].to_numpy(zero_copy_only=False).astype(bool)
                distinct, number = np.unique(tokens.hashes, return_inverse=True)
                counts = np.bincount(number, ~held_out[tokens.text], len(distinct)).astype(np.int64)
                cuts = arrays.bucket_cuts(distinct, buckets)
                sent = np.flatnonzero(np.diff(cuts))
                parts = [slice(cuts[b], cuts[b + 1]) for b in sent]
                nothing = [None] * len(sent)
                yield pa.record_batch({
                    "block": pa.array([block] * (len(sent) + 1), pa.int64()),
                    "bucket": pa.array([*sent, TOTALS], pa.int32()),
                    "tokens": pa.array([*[arrays.packed(distinct[p]) for p in parts], _planes(number)],
                                       pa.binary()),
                    "counts": pa.array([*[_planes(counts[p]) for p in parts], None], pa.binary()),
                    "keys": pa.array([*nothing, texts["row_key"].to_pylist()], pa.list_(pa.int64())),
                    "held_out": pa.array([*nothing, held_out.tolist()], pa.list_(pa.bool_())),
                    "lengths": pa.array([*nothing, tokens.count.tolist()], pa.list_(pa.int64()))})
                block += 1
    return split


def _count(buckets: int) -> Callable:
    def count(table: pa.Table) -> pa.Table:
        """Counts and numbers of each block's tokens of one bucket, and the bucket's totals."""
        lists = [arrays.unpacked(data) for data in table["tokens"].to_pylist()]
        distinct, number = np.unique(np.concatenate(lists), return_inverse=True)
        counts = np.bincount(number, np.concatenate([
            _numbers(data, len(x)) for data, x in zip(table["counts"].to_pylist(), lists)]))
        counts = counts.astype(np.int64)
        bucket, known = table["bucket"][0].as_py(), int((counts > 0).sum())
        # Hashes deal words evenly to the buckets, so equal ranks are about equally frequent.
        order = np.argsort(-counts, kind="stable")
        ids = np.empty_like(counts)
        ids[order] = np.arange(len(order)) * buckets + bucket
        both = np.stack([counts, ids])[:, number]
        ends = np.cumsum([len(x) for x in lists])
        answers = [_planes(part) for part in np.split(both, ends[:-1], axis=1)]
        sums = np.concatenate(([0], np.cumsum(counts[order])))[np.minimum(RANKS, len(order))]
        return pa.table({
            "block": pa.array([*table["block"].to_pylist(), TOTALS], pa.int64()),
            "bucket": pa.array([bucket] * (len(lists) + 1), pa.int32()),
            "size": pa.array([*[len(x) for x in lists], known], pa.int64()),
            "data": pa.array([*answers, None], pa.binary()),
            "sums": pa.array([None] * len(lists) + [sums.tolist()], pa.list_(pa.int64()))})
    return count


def _vocabulary(totals: DataFrame, buckets: int) -> Vocabulary:
    """The buckets' totals put together."""
    distinct, most = totals.agg(F.sum("size"), F.max("size")).first()
    sums = dict(totals.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect())
    tokens, unknown = max(sums.values(), default=0), (most or 0) * buckets
    inner = [k for k in sorted(sums) if RANKS[k] * buckets < unknown]
    return Vocabulary(
        tokens, distinct or 0, unknown,
        np.array([0, *RANKS[inner] * buckets, *[unknown] * (unknown > 0), unknown + 1]),
        np.array([0, *[sums[k] for k in inner], *[tokens] * (unknown > 0), tokens + 1], float))


MESSAGE = "share int, block long, size long, tokens binary, trains binary, texts array<struct<" \
          "row_key: long, held_out: boolean, n_tokens: long, n_known: long, base_score: double>>"


def _send(shared, shares: int) -> Callable:
    def send(key: tuple[pa.Scalar, ...], blocks: pa.Table, answers: pa.Table) -> pa.Table:
        """A block's tokens and the two words before each, for every share; and what is known of its texts."""
        vocabulary, block = shared.value, blocks.to_pylist()[0]
        answers = answers.sort_by("bucket")
        counts, ids = np.concatenate([
            _numbers(data, 2 * size).reshape(2, -1)
            for data, size in zip(answers["data"].to_pylist(), answers["size"].to_pylist())], axis=1)
        ids = np.where(counts > 0, ids, vocabulary.unknown)
        lengths, held_out = np.array(block["lengths"]), np.array(block["held_out"], bool)
        number = _numbers(block["tokens"], lengths.sum())
        ends, text = np.cumsum(lengths), np.repeat(np.arange(len(lengths)), lengths)
        position = np.arange(len(number)) - np.repeat(ends - lengths, lengths)
        counts, ids = counts[number], ids[number]
        total = lambda values: np.bincount(text, values, len(lengths))
        base = np.log10((counts + 1) / (vocabulary.tokens + vocabulary.distinct + 1))
        texts = [dict(zip(("row_key", "held_out", "n_tokens", "n_known", "base_score"), values))
                 for values in zip(block["keys"], block["held_out"], block["lengths"],
                                   total(counts > 0).astype(int).tolist(), total(base).tolist())]
        back = words_before(position, ids, vocabulary.unknown + 1)
        # A text's first word comes as often as there are ends of texts.
        before = np.where(position > 0, np.roll(counts, 1), counts[-1])
        dealt = int(arrays.spread(np.array([key[0].as_py()], np.uint64))[0] >> np.uint64(1))
        turn = dealt % (before // SHARE_TOKENS + 1)
        mixed = arrays.spread((back[0] * SHARE_TOKENS + turn).astype(np.uint64))
        share = (mixed % np.uint64(shares)).astype(np.int64)
        order = np.argsort(share, kind="stable")
        cuts = np.searchsorted(share[order], np.arange(shares + 1))
        sent = np.flatnonzero(np.diff(cuts))
        parts = [order[cuts[s]:cuts[s + 1]] for s in sent]
        trains = ~held_out[text]
        # The texts' numbers travel as steps from one token to the next.
        tokens = [_planes(np.stack([ids[p], *back[:, p], np.diff(text[p], prepend=0)])) for p in parts]
        return pa.table({
            "share": pa.array([*sent, -1 - dealt % shares], pa.int32()),
            "block": pa.array([key[0].as_py()] * (len(sent) + 1), pa.int64()),
            "size": pa.array([*[len(p) for p in parts], 0], pa.int64()),
            "tokens": pa.array([*tokens, None], pa.binary()),
            "trains": pa.array([*[np.packbits(trains[p]).tobytes() for p in parts], None], pa.binary()),
            "texts": pa.array([None] * len(sent) + [texts], pa.list_(pa.struct([
                ("row_key", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                ("n_known", pa.int64()), ("base_score", pa.float64())])))})
    return send


def _learn(shared) -> Callable:
    def learn(table: pa.Table) -> pa.Table:
        """Train one share's weights, and sum the log10 chances of its tokens for every text."""
        if table["share"][0].as_py() < 0:  # what is known of the texts passes through
            empty = pa.nulls(len(table), pa.binary())
            return pa.table({"block": table["block"], "size": table["size"], "at": empty,
                             "logs": empty, "texts": table["texts"]})
        table = table.sort_by("block")
        sizes = table["size"].to_pylist()
        ids, last, second, step = np.concatenate([
            _numbers(data, 4 * size).reshape(4, -1)
            for data, size in zip(table["tokens"].to_pylist(), sizes)], axis=1)
        trains = np.concatenate([np.unpackbits(np.frombuffer(data, np.uint8), count=size)
                                 for data, size in zip(table["trains"].to_pylist(), sizes)])
        logs = learned_logs(shared.value, np.stack([last, second]), ids, trains)
        at, sums, ends = [], [], np.cumsum(sizes)
        for low, high in zip(ends - sizes, ends):
            first = np.flatnonzero(np.append(True, step[low + 1:high] > 0))
            at.append(np.cumsum(step[low:high])[first])
            sums.append(np.rint(np.add.reduceat(logs[low:high], first, dtype=float) / -LOG_UNIT))
        return pa.table({
            "block": table["block"], "size": pa.array([len(x) for x in at], pa.int64()),
            "at": pa.array([_planes(np.diff(x, prepend=0)) for x in at], pa.binary()),
            "logs": pa.array([_planes(x) for x in sums], pa.binary()),
            "texts": table["texts"]})
    return learn


def _total(tokens: int) -> Callable:
    def total(table: pa.Table) -> pa.Table:
        """One row for each text of a block."""
        texts = next(x for x in table["texts"] if x.is_valid).values
        score = np.zeros(len(texts))
        for size, at, logs in zip(*(table[name].to_pylist() for name in ("size", "at", "logs"))):
            if size:
                score[np.cumsum(_numbers(at, size))] -= _numbers(logs, size) * LOG_UNIT
        columns = {field.name: texts.field(field.name) for field in texts.type}
        return pa.table(columns | {"train_tokens": pa.array([tokens] * len(texts), pa.int64()),
                                   "score": pa.array(score)})
    return total


def score_texts(documents: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The log10 probability of every text under a model of the texts that are not held out.

    One row per input row: its other columns as ``row``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single-word counts, plus one) and ``score`` (the model).
    A null or empty text has one token, its end.  A null condition counts as
    not held out.  Without any training text all words are unknown.
    """
    spark = documents.sparkSession
    rows = keyed(documents.withColumn("held_out", F.coalesce(held_out, F.lit(False))))
    shares = block_count(rows, block_bytes)
    blocks_path, answers_path = work_path(spark, "token-blocks"), work_path(spark, "token-counts")
    # Stored, as a block's number is that of the task that made it.
    rows.select("row_key", "text", F.col("row.held_out").alias("held_out")).mapInArrow(
        _split(shares, block_bytes),
        "block long, bucket int, tokens binary, counts binary, keys array<long>, "
        "held_out array<boolean>, lengths array<long>").write.parquet(blocks_path)
    stored = spark.read.parquet(blocks_path)
    stored.where(F.col("bucket") != TOTALS).select("block", "bucket", "tokens", "counts").groupBy(
        "bucket").applyInArrow(
        _count(shares), "block long, bucket int, size long, data binary, sums array<long>"
    ).write.parquet(answers_path)
    answers = spark.read.parquet(answers_path)
    vocabulary = _vocabulary(answers.where(F.col("block") == TOTALS), shares)
    shared = spark.sparkContext.broadcast(vocabulary)
    blocks = stored.where(F.col("bucket") == TOTALS).select("block", "tokens", "keys", "held_out", "lengths")
    numbers = answers.where(F.col("block") != TOTALS).select("block", "bucket", "size", "data")
    learned = blocks.groupBy("block").cogroup(numbers.groupBy("block")).applyInArrow(
        _send(shared, shares), MESSAGE).groupBy("share").applyInArrow(
        _learn(shared), "block long, size long, at binary, logs binary, " + MESSAGE[MESSAGE.index("texts"):])
    scores = learned.groupBy("block").applyInArrow(
        _total(vocabulary.tokens), "row_key long, held_out boolean, n_tokens long, n_known long, "
        "base_score double, train_tokens long, score double")
    return rows.select("row_key", "row").join(scores, "row_key").select(
        "row", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of ``documents``; a seventh of them, by a checksum of the id, is held out."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_texts(documents, fold == 2).select(
        "row.doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
