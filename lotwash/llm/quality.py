"""Document quality by weak supervision: rules vote, and their agreement weighs them.

No single rule decides. Each votes for good, votes for bad, or abstains, and
expectation-maximisation over all documents estimates how often each rule is right when
it votes. The posterior probability of being good then replaces all-must-pass filtering.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.llm.frames import durable, map_batches, text_bytes
from lotwash.llm.word_hashes import run_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SYMBOLS = b"#*$%&|<>"
#: White space, and the bytes that continue a UTF-8 character.
_NOT_COUNTED = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SENTENCE = re.compile("[.!?](?=\\s|$)|。|！|？".encode())
_MARK = re.compile(b"[" + re.escape(_SYMBOLS) + b"]+")
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts", "n_sentences", "n_marks")
#: Votes for bad and for good that every rule starts with, among good and among bad texts.
PRIOR = ((0.1, 4.9), (1.0, 3.0))


def rules() -> list[Column]:
    """The rules' votes: 1 for good, -1 for bad, 0 to abstain."""
    c = F.col

    def at_most(part: str, whole: str, share: float) -> Column:
        return F.when(c(whole) == 0, 0).when(c(part) > share * c(whole), -1).otherwise(1)

    return [
        at_most("n_symbols", "n_words", 0.25),
        at_most("n_marks", "n_words", 0.3),
        at_most("n_repeat_words", "n_words", 0.4),
        at_most("n_dup_lines", "n_lines", 0.4),
        at_most("n_capitals", "word_chars", 0.4),
        at_most("n_shouts", "n_words", 0.25),
        at_most("word_chars", "n_words", 20.0),
        F.when(c("n_sentences") == 0, -1).when(c("word_chars").between(10 * c("n_sentences"), 400 * c("n_sentences")), 1).otherwise(0),
    ]


def measure(text: bytes) -> tuple[int, ...]:
    """The counts named in _MEASURES for one text; words are divided by ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) >= 3:
        _, which, counts = np.unique(run_hashes(word_hashes(words), 3), return_inverse=True, return_counts=True)
        edges = np.zeros(len(words) + 1, bool)
        again = np.flatnonzero(counts[which] > 1)
        for k in range(3):
            edges[again + k] = True
        repeated = int(edges.sum())
    gone = lambda characters: len(text) - len(text.translate(None, characters))
    return (len(words), len(text) - gone(_NOT_COUNTED), gone(_SYMBOLS), len(lines) - len(set(lines)), repeated,
            len(lines), gone(_CAPITALS), text.count(b"!"),
            len(_SENTENCE.findall(text)), len(_MARK.findall(text)))


def weigh(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of good for each pattern of votes (1, -1 or 0 for each rule).

    How often each rule votes for bad is estimated once among good texts and once among
    bad ones, together with the share of good texts. A rule that votes alike in both says
    nothing, and one that others confirm says much. The only bound is that no rule
    is worse than chance, which fixes which of the two classes is the good one; PRIOR counts
    for as many texts as it says, so any larger corpus outweighs it.
    """
    against, cast = (votes < 0).astype(float), (votes != 0).astype(float)
    in_good, in_bad = (np.full(votes.shape[1], a / (a + b)) for a, b in PRIOR)
    good = 0.8
    for _ in range(rounds):
        pull = (against * np.log(in_good / in_bad) + (cast - against) * np.log((1 - in_good) / (1 - in_bad))).sum(1)
        posterior = 1 / (1 + np.exp(-np.clip(pull + np.log(good / (1 - good)), -50, 50)))
        in_good, in_bad = (((counts * share) @ against + a) / ((counts * share) @ cast + a + b)
                           for share, (a, b) in zip((posterior, 1 - posterior), PRIOR))
        chance = (counts @ against + PRIOR[0][0] + PRIOR[1][0]) / (counts @ cast + np.sum(PRIOR))
        in_good, in_bad = np.minimum(in_good, chance), np.maximum(in_bad, chance)
        good = (counts @ posterior + 1) / (counts.sum() + 2)
    return posterior


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """(id, the measures, base_failed, votes, quality, kept) for every document.

    base_failed marks texts under MIN_WORDS words and texts with over half of their words
    in repeated three-word runs; they are never kept. Others are kept if their posterior
    quality reaches `threshold`. Null and empty texts have no words and fail. Repeated rows
    are judged alike; an empty table gives an empty result; other columns are ignored.
    Only the counts of vote patterns, at most three to the number of rules, reach the driver.
    """
    def work(batch: pa.RecordBatch) -> dict:
        rows = np.array([measure(t) for t in batch.column("text").to_pylist()], np.int64)
        return {"id": batch.column("id")} | {name: rows[:, i] for i, name in enumerate(_MEASURES)}

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text"))
    measured = map_batches(rows, work, "id bigint, " + ", ".join(f"{m} bigint" for m in _MEASURES))

    voted = durable(measured.withColumn("votes", F.array(*rules())))
    patterns = voted.groupBy("votes").count().collect()
    if patterns:
        posterior = weigh(np.array([r["votes"] for r in patterns]), np.array([r["count"] for r in patterns], float))
    else:
        posterior = np.zeros(0)
    table = docs.sparkSession.createDataFrame([(r["votes"], float(p)) for r, p in zip(patterns, posterior)], "votes array<int>, quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (voted.join(F.broadcast(table), "votes").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
