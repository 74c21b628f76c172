"""Masked pseudo-likelihood: how well both sides of every word predict it.

A small network sees the two words before and the two after a hidden word and predicts
the hidden word's class; within a class, a word is as likely as it is frequent in the
corpus. The sum of these log-probabilities over a text's words scores the text.

Word counts cover the whole corpus, and every word has its own: frequent words find theirs
in a table that all tasks hold, rarer ones by a join. The network is trained where the texts
lie: every task improves a copy of the weights on its own texts, and the copies are averaged,
weighted by the words they saw, before the next round.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm.frames import durable, map_batches, text_bytes

#: Most frequent words whose counts every task holds; the others' are joined.
KNOWN_WORDS = 100_000
#: Words with an embedding of their own; all others share OTHER_IDS embeddings by hash.
OWN_WORDS = 6000
OTHER_IDS = 1000
CLASSES = 64
SIDE = 2
EMBEDDING = 8
HIDDEN = 32
#: Every word is trained on in one of the rounds.
ROUNDS = 2
_STEP = 512
_BATCH = 4096
#: Steps of word frequency in a doubling, by which the most frequent words are told.
_LEVELS = 8


@dataclass
class Vocabulary:
    """known: place of each frequent word in id_of and log_count; class_of: class of every id;
    log_mass: logarithm of the number of words in each class."""

    known: dict[bytes, int]
    id_of: np.ndarray
    log_count: np.ndarray
    class_of: np.ndarray
    log_mass: np.ndarray

    @property
    def outside(self) -> int:
        """The id of places before and after a text."""
        return len(self.class_of)

    def encode(self, text: bytes) -> tuple[np.ndarray, float, list[bytes]]:
        """The words' ids, the sum of the known words' logarithmic counts, and the other words."""
        words = text.lower().split()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int32, len(words))
        unknown = np.flatnonzero(at < 0)
        rare = [words[i] for i in unknown]
        ids = self.id_of[at]
        ids[unknown] = [_shared_id(word) for word in rare]
        return ids, float(self.log_count[at].sum()), rare


def _shared_id(word: bytes) -> int:
    return OWN_WORDS + zlib.crc32(word) % OTHER_IDS


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often every word stands in the corpus."""
    def tally(batch: pa.RecordBatch) -> dict:
        seen: Counter = Counter()
        for text in batch.column("text").to_pylist():
            seen.update(text.lower().split())
        return {"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())}

    return durable(map_batches(texts.select("text"), tally, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")))


def build_vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary, with ids dealt to classes of about equal weight, and the counts that it doesn't hold."""
    level = F.floor(F.log2("n") * _LEVELS)
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda row: -row["level"])
    fits = [row["level"] for row, words in zip(sizes, np.cumsum([row["count"] for row in sizes])) if words <= KNOWN_WORDS]
    lowest = min(fits, default=1 << 20)
    known = sorted(counts.where(level >= lowest).collect(), key=lambda row: (-row["n"], row["word"]))
    weight = np.zeros(OWN_WORDS + OTHER_IDS)
    for row in counts.groupBy(F.pmod(F.crc32("word"), F.lit(OTHER_IDS)).cast("int").alias("bucket")).agg(F.sum("n").alias("n")).collect():
        weight[OWN_WORDS + row["bucket"]] = row["n"]
    for i, row in enumerate(known[:OWN_WORDS]):
        weight[i] = row["n"]
        weight[_shared_id(row["word"])] -= row["n"]
    order = np.argsort(-weight, kind="stable")
    class_of = np.empty(len(weight), np.int64)
    class_of[order] = np.minimum(np.cumsum(weight[order]) / max(weight.sum(), 1) * CLASSES, CLASSES - 1).astype(int)
    words = [bytes(row["word"]) for row in known]
    # The last place, -1, is that of words without a place.
    id_of = np.array([i if i < OWN_WORDS else _shared_id(word) for i, word in enumerate(words)] + [0], np.int16)
    log_count = np.log([row["n"] for row in known] + [1])
    log_mass = np.log(np.maximum(np.bincount(class_of, weight, CLASSES), 0.01))
    return Vocabulary(dict(zip(words, range(len(words)))), id_of, log_count, class_of, log_mass), counts.where(level < lowest)


class Network:
    """Embeddings of the words on both sides, one hidden layer, a softmax over classes."""

    def __init__(self, flat: np.ndarray, words: int):
        shapes = [(words, EMBEDDING), (2 * SIDE * EMBEDDING, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,)]
        self.flat, self.parts, at = flat, [], 0
        for shape in shapes:
            size = int(np.prod(shape))
            self.parts.append(flat[at:at + size].reshape(shape))
            at += size

    @classmethod
    def start(cls, words: int, seed: int = 11) -> Network:
        size = words * EMBEDDING + 2 * SIDE * EMBEDDING * HIDDEN + HIDDEN + HIDDEN * CLASSES + CLASSES
        net = cls(np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32), words)
        net.parts[2][:] = net.parts[4][:] = 0
        return net

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What the words around show, the hidden layer, and the classes' odds: one column a word; last, their logarithms."""
        table, first, first_bias, last, last_bias = self.parts
        seen = table[around].reshape(len(around), -1)
        hidden = np.tanh(first.T @ seen.T + first_bias[:, None])
        logits = last.T @ hidden + last_bias[:, None]
        logits -= logits.max(0)
        return seen, hidden, np.exp(logits), logits

    def log_probability(self, around: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        odds, logits = self.forward(around)[2:]
        return logits[wanted, np.arange(len(wanted))] - np.log(odds.sum(0))

    def learn(self, around: np.ndarray, wanted: np.ndarray, rate: float) -> None:
        table, first, first_bias, last, last_bias = self.parts
        seen, hidden, error, _ = self.forward(around)
        error /= error.sum(0)
        error[wanted, np.arange(len(wanted))] -= 1
        error *= np.float32(rate / np.sqrt(len(wanted)))
        back = (last @ error) * (1 - hidden * hidden)
        spread = first @ back
        last -= hidden @ error.T
        last_bias -= error.sum(1)
        first -= seen.T @ back.T
        first_bias -= back.sum(1)
        cells = around.T[:, None, :] * EMBEDDING + np.arange(EMBEDDING)[:, None]
        table -= np.bincount(cells.ravel(), spread.ravel(), table.size).reshape(table.shape).astype(np.float32)


def _around(ids: list[np.ndarray], outside: int) -> tuple[np.ndarray, np.ndarray]:
    """Word ids of all texts in a row, and the ids on both sides of each, never of other texts."""
    gap = np.full(SIDE, outside, np.int32)
    line = np.concatenate([gap] + [x for part in ids for x in (part, gap)])
    at = np.flatnonzero(line != outside)
    return line[at], np.stack([line[at + k] for k in range(-SIDE, SIDE + 1) if k], 1)


def _ids(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """The batch's encoded texts, a few hundred at a time."""
    texts = batch.column("ids").to_pylist()
    for at in range(0, len(texts), 256):
        yield [np.frombuffer(text, np.int16) for text in texts[at:at + 256]]


def train(encoded: DataFrame, vocabulary: Vocabulary) -> Network:
    """Train in rounds of local steps and averaging. What tasks send is a weight vector each,
    summed by place before and after the shuffle, so it grows with the input's partitions
    while the driver gets one vector."""
    context = encoded.sparkSession.sparkContext
    outside, class_of = vocabulary.outside, vocabulary.class_of
    net = Network.start(outside + 1)
    net.parts[4][:] = vocabulary.log_mass - vocabulary.log_mass.max()  # before any training, classes are as likely as they are frequent
    for turn in range(ROUNDS):
        shared = context.broadcast(net.flat)

        def improve(batches: Iterator[pa.RecordBatch], turn=turn, shared=shared) -> Iterator[pa.RecordBatch]:
            local, seen = Network(shared.value.copy(), outside + 1), 0
            for batch in batches:
                for ids in _ids(batch):
                    target, around = _around(ids, outside)
                    target, around = class_of[target[turn::ROUNDS]], around[turn::ROUNDS]
                    for k in range(0, len(target), _STEP):
                        local.learn(around[k:k + _STEP], target[k:k + _STEP], 0.1)
                    seen += len(target)
            if seen:
                size = len(local.flat)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(local.flat.astype(float) * seen),
                                                  pa.array(np.full(size, seen, np.int64))], ["place", "value", "seen"])

        sums = (encoded.select("ids").mapInArrow(improve, "place int, value double, seen bigint")
                .groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow())
        if sums.num_rows:
            flat = net.flat.copy()
            flat[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
            net = Network(flat, outside + 1)
    return net


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, log_likelihood, per_word) after training on the same texts.

    log_likelihood is the sum over all words of the text, per_word its mean. Null, empty
    and blank texts have no words and score 0. Repeated rows score alike; an empty table
    gives an empty result; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text"))
    vocabulary, other_counts = build_vocabulary(count_words(texts))
    words = context.broadcast(vocabulary)

    def encode(batch: pa.RecordBatch) -> dict:
        ids, logs, rare = zip(*map(words.value.encode, batch.column("text").to_pylist()))
        return {"key": batch.column("key"), "id": batch.column("id"), "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                "log_counts": np.array(logs), "rare": pa.array([b" ".join(x) or None for x in rare], pa.binary())}

    encoded = durable(map_batches(texts.withColumn("key", F.monotonically_increasing_id()), encode,
                                  "key bigint, id bigint, ids binary, log_counts double, rare binary"))
    # Words seen once are left without a partner: the logarithm of their count is 0.
    rare = (encoded.where("rare is not null").select("key", F.explode(F.split(F.col("rare").cast("string"), " ")).alias("word"))
            .withColumn("word", F.col("word").cast("binary")).join(other_counts.where("n > 1"), "word").groupBy("key").agg(F.sum(F.log("n")).alias("rare_log_counts")))
    outside, class_of, log_mass = vocabulary.outside, vocabulary.class_of, vocabulary.log_mass
    weights = context.broadcast(train(encoded, vocabulary).flat)

    def work(batch: pa.RecordBatch) -> dict:
        net = Network(weights.value, outside + 1)
        sizes, sums = [], []
        for ids in _ids(batch):
            target, around = _around(ids, outside)
            target = class_of[target]
            logs = -log_mass[target]
            for k in range(0, len(target), _BATCH):
                logs[k:k + _BATCH] += net.log_probability(around[k:k + _BATCH], target[k:k + _BATCH])
            size = np.array([len(x) for x in ids])
            sizes.append(size)
            sums.append(np.bincount(np.repeat(np.arange(len(ids)), size), logs, len(ids)))
        return {"key": batch.column("key"), "id": batch.column("id"), "n_words": np.concatenate(sizes).astype(np.int64),
                "score": np.concatenate(sums) + batch.column("log_counts").to_numpy()}

    scored = map_batches(encoded.select("key", "id", "ids", "log_counts"), work, "key bigint, id bigint, n_words bigint, score double").join(rare, "key", "left")
    total = F.col("score") + F.coalesce("rare_log_counts", F.lit(0.0))
    return scored.select("id", "n_words", total.alias("log_likelihood"), (total / F.greatest("n_words", F.lit(1))).alias("per_word"))
