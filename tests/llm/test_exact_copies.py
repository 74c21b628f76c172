"""Exact copies against grouping in Python; all texts are made up for the test."""

import collections
import hashlib
import random

import pytest

from lotwash.llm import exact_copies


@pytest.fixture
def texts():
    rng = random.Random(2)
    stems = ["", "Ab", "ab", "abc", "abd", "Äb", "äb", "x" * 5000, "x" * 5000 + "Y", "x" * 4999 + "z"]
    return [None, None, *[rng.choice(stems) + rng.choice(["", "q", "Q"]) for _ in range(300)], "long " * 200_000, "Long " * 200_000]


def _expected(rows):
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[(text or "").encode().lower()].append(i)
    return sorted(((i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(text).digest())
                   for text, ids in groups.items() for i in ids), key=str)


def _found(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash", -1) for i, t in rows], "doc_id bigint, text string, digest string, copies int")
    return sorted(((r["id"], r["owner"], r["copies"], bytes(r["digest"])) for r in exact_copies.exact_copies(docs.repartition(3)).collect()), key=str)


def test_every_row_finds_its_owner(spark, texts):
    rows = list(enumerate(texts))
    assert _found(spark, rows) == _expected(rows)


def test_null_and_repeated_ids_and_a_group_with_most_rows(spark):
    rows = [(None, "a"), (None, "A"), (3, "b"), (3, "b"), (None, "b"), (4, "c"), *[(i, "hot") for i in range(10, 1500)]]
    assert _found(spark, rows) == _expected(rows)


def test_empty_table(spark):
    assert _found(spark, []) == []


def test_a_small_trie_spills_subtrees_and_loses_nothing(spark, texts, monkeypatch):
    trie, out = exact_copies.Trie(), []
    for i, text in enumerate(texts):
        trie.insert((text or "").encode().lower(), i)
        if trie.size() > 3000:
            out += trie.spill(1000)
            assert trie.size() <= 1000
    out += trie.spill()
    copies = collections.Counter()
    for text, _, n in out:
        copies[text] += n
    assert copies == collections.Counter((t or "").encode().lower() for t in texts)
    assert trie.size() == 0 and not list(trie.spill())
