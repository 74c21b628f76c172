"""Every word counts for itself, and the sides of a word tell it (texts made up for the tests)."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from lotwash.llm import pseudo_likelihood
from lotwash.llm.pseudo_likelihood import CLASSES, Network, build_vocabulary, count_words


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.fixture
def few_known_words(monkeypatch):
    """With five known words, even a small corpus has words whose counts are joined."""
    monkeypatch.setattr(pseudo_likelihood, "KNOWN_WORDS", 5)


def test_every_word_has_its_own_share(spark, few_known_words):
    rng = random.Random(1)
    common, middling = ["the", "of", "and"], [f"mid{i}" for i in range(40)]
    texts = [" ".join(rng.choice(common) if rng.random() < 0.5 else rng.choice(middling) for _ in range(60)) for _ in range(80)]
    once = " ".join(f"once{i}" for i in range(30))
    texts += [once, " ".join(middling[:30]), " ".join(common * 10), "Mid1  MID2\tmid1", None, "", " \n", "x" * 200_000 + " the"]
    got = {r["id"]: r for r in pseudo_likelihood.score_texts(_docs(spark, texts)).collect()}
    assert len(got) == len(texts) and got[87]["n_words"] == 2
    assert got[80]["per_word"] < got[81]["per_word"] < got[82]["per_word"]
    assert [(got[i]["n_words"], got[i]["log_likelihood"]) for i in (84, 85, 86)] == [(0, 0.0)] * 3


def test_scores_equal_the_sum_over_all_words(spark, few_known_words, monkeypatch):
    """Without training every word's probability is its share of the corpus, so the sums can be checked by counting."""
    def untrained(encoded, vocabulary):
        net = Network.start(vocabulary.outside + 1)
        net.flat[:] = 0
        net.parts[4][:] = vocabulary.log_mass
        return net

    monkeypatch.setattr(pseudo_likelihood, "train", untrained)
    rng = random.Random(2)
    texts = [" ".join(f"w{min(int(rng.expovariate(0.1)), 90)}" for _ in range(rng.randrange(80))) for _ in range(60)]
    texts += [texts[0], "Straße ÉTÉ naïve", None]
    counts = Counter(w for t in texts for w in (t or "").encode().lower().split())
    total = sum(counts.values())
    for row in pseudo_likelihood.score_texts(_docs(spark, texts)).collect():
        words = (texts[row["id"]] or "").encode().lower().split()
        assert row["n_words"] == len(words)
        assert row["log_likelihood"] == pytest.approx(sum(math.log(counts[w] / total) for w in words), abs=0.02)


def test_known_words_stay_within_their_number(spark, few_known_words):
    counts = count_words(_docs(spark, ["a a a a b b b c c d e f g h"]).selectExpr("cast(text as binary) as text"))
    vocabulary, others = build_vocabulary(counts)
    assert set(vocabulary.known) == {b"a", b"b", b"c"} and others.count() == 5
    assert np.exp(vocabulary.log_mass).sum() == pytest.approx(14, abs=0.01 * CLASSES)
