"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every word is a bag of character n-grams, and every n-gram has a vector. A text's vector
is the average over all n-grams of all its words; a linear softmax on top gives the score.
Vectors and softmax are trained together, so a misspelt or unseen word scores like the
words it shares n-grams with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm.frames import map_batches

#: Lengths of the n-grams; words get a mark in front and behind first.
GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 16
DIMENSIONS = 8
#: Scale of a text's averaged vector before the softmax.
GAIN = 20.0
#: Labelled rows of each class that a model is trained on at most.
ROWS_PER_CLASS = 4000
EPOCHS = 12
#: Words whose sums a scoring task keeps; a full table starts over.
KEPT = 300_000


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of the words, and the number of the word it comes from."""
    marked = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), sizes)
    rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(marked))
    buckets, owners = [], []
    for size in GRAM_SIZES:
        count = max(0, len(marked) - size + 1)
        code = np.full(count, size, np.uint64)
        for k in range(size):
            code = (code ^ marked[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        whole = rest[:count] >= size
        buckets.append((code[whole] % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(owner[:count][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


@dataclass
class Model:
    """weight: what each n-gram adds to the averaged log-odds (its vector times the softmax's)."""

    weight: np.ndarray
    bias: float

    def score(self, mean: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30)))


def train(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, importance: np.ndarray, seed: int = 7) -> Model:
    """Fit vectors and softmax by Adam; bags hold each text's n-gram buckets and their shares."""
    if not len(toxic) or toxic.min() == toxic.max():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return Model(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    parts = [table, layer, bias]
    first = [np.zeros_like(p) for p in parts]
    second = [np.zeros_like(p) for p in parts]
    wanted = np.eye(2, dtype=np.float32)[toxic.astype(int)]
    step = 0
    for epoch in range(EPOCHS):
        rate = 0.03 * (1 - epoch / EPOCHS)
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 128):
            rows = order[at:at + 128]
            ids = np.concatenate([bags[i][0] for i in rows])
            shares = np.concatenate([bags[i][1] for i in rows])
            owner = np.repeat(np.arange(len(rows)), [len(bags[i][0]) for i in rows])
            mean = np.stack([np.bincount(owner, shares * table[ids, d], len(rows)) for d in range(DIMENSIONS)], 1) * GAIN
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - wanted[rows]) * importance[rows, None] / len(rows)
            back = (error @ layer.T) * GAIN
            slopes = [np.stack([np.bincount(ids, shares * back[owner, d], BUCKETS) for d in range(DIMENSIONS)], 1), mean.T @ error, error.sum(0)]
            step += 1
            for part, slope, m, v in zip(parts, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                part -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    toward = layer[:, 1] - layer[:, 0]
    return Model((table @ toward * GAIN).astype(np.float64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", rows_per_class: int = ROWS_PER_CLASS) -> Model:
    """Train on the labelled rows of both tables, at most `rows_per_class` of each class.

    The rows are picked by a hash of their id, and weighted so that the classes count as
    they do among all labels. Labels that are null, repeated or without a document are
    left out. With one class only, the model scores every text with that class's share.
    """
    marks = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
             .groupBy(F.col(id_column).alias("id")).agg(F.max(F.col(label_column).cast("int")).alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    picked = None
    for mark in totals:
        some = marks.where(F.col("toxic") == mark).orderBy(F.xxhash64("id"), "id").limit(rows_per_class)
        picked = some if picked is None else picked.union(some)
    if picked is None:
        return train([], np.zeros(0), np.zeros(0))

    def bag(batch: pa.RecordBatch) -> dict:
        made = []
        for text in batch.column("text").to_pylist():
            words = _words(text)
            ids, counts = np.unique(grams(words)[0], return_counts=True) if words else (np.zeros(0, np.int32), np.zeros(0))
            made.append((ids.astype("<i4").tobytes(), (counts / max(1, counts.sum())).astype("<f4").tobytes()))
        return {"place": batch.column("place"), "toxic": batch.column("toxic"),
                "ids": pa.array([x for x, _ in made], pa.binary()), "shares": pa.array([x for _, x in made], pa.binary())}

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        toxic = np.concatenate([batch.column("toxic").to_numpy() for batch in held])
        counted = np.bincount(toxic, minlength=2)
        weight = np.array([totals.get(k, 0) / max(1, counted[k]) for k in (0, 1)])
        importance = weight[toxic] * len(toxic) / max(1, (weight * counted).sum())
        # Views of the batches' own memory, not copies.
        bags = [(np.frombuffer(i.as_buffer(), "<i4"), np.frombuffer(s.as_buffer(), "<f4"))
                for batch in held for i, s in zip(batch.column("ids"), batch.column("shares"))]
        model = train(bags, toxic, importance)
        yield pa.RecordBatch.from_arrays([pa.array([model.weight.astype("<f8").tobytes()], pa.binary()), pa.array([model.bias])], ["weight", "bias"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = rows.join(F.broadcast(picked), "id").select(F.monotonically_increasing_id().alias("place"), "toxic", "text")
    bags = map_batches(found, bag, "place bigint, toxic int, ids binary, shares binary")
    # One task trains on the bounded pick, in the table's order; only the model comes to the driver.
    made = bags.repartition(1).sortWithinPartitions("place").mapInArrow(fitted, "weight binary, bias double").collect()
    return Model(np.frombuffer(made[0]["weight"], "<f8"), made[0]["bias"]) if made else train([], np.zeros(0), np.zeros(0))


class _Scorer:
    """Scores texts from per-word sums, which it keeps between batches."""

    def __init__(self, model: Model):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.sums = np.zeros(0)
        self.counts = np.zeros(0)

    def mean(self, words: list[str]) -> float:
        new = list({w for w in words if w not in self.known})
        if new:
            if self.known and len(self.known) + len(new) > KEPT:
                self.clear()
                new = list(set(words))
            ids, owner = grams(new)
            size = len(self.known)
            if size + len(new) > len(self.sums):
                room = np.zeros(size + 2 * len(new) + 1024)
                self.sums, self.counts = np.concatenate((self.sums, room)), np.concatenate((self.counts, room))
            self.sums[size:size + len(new)] = np.bincount(owner, self.model.weight[ids], len(new))
            self.counts[size:size + len(new)] = np.bincount(owner, minlength=len(new))
            self.known.update(zip(new, range(size, size + len(new))))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return self.sums[at].sum() / max(1.0, self.counts[at].sum())


def score(docs: DataFrame, model: Model, text_column: str = "text", out_column: str = "toxicity") -> DataFrame:
    """All rows of `docs` with the probability that each text is toxic.

    The whole text counts. Null, empty and blank texts get the score of an empty bag.
    Repeated rows score alike; an empty table gives an empty result; a column that is
    already named `out_column` is replaced. The model, fixed in size, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[_Scorer] = []

    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd

        if not scorers:
            scorers.append(_Scorer(shared.value))
        means = [scorers[0].mean(w) if (w := _words(t)) else 0.0 for t in texts]
        return pd.Series(shared.value.score(np.array(means, float)))

    return docs.withColumn(out_column, scored(F.col(text_column)))
