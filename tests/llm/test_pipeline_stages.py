"""The corpus pipeline's stages on odd rows and columns (all texts are made up for the tests)."""

import random

import pytest

import corpus_pipeline

#: Columns named as those that the stages make for themselves.
EXTRA = ["n_words", "n_removed", "kept", "row", "id", "toxicity", "in_file", "kept_place", "key", "_leak"]


def _prose(rng, n):
    return " ".join(a + b + c for a, b, c in zip(*(rng.choices(s, k=n) for s in (["ka", "lo", "mi", "ne", "pu"], ["ra", "sti", "ve", "dun"], ["", "ne", "x", "ta", "bo"]))))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(6)
    folder = tmp_path_factory.mktemp("tables")
    # "grobnik" stands for an insult, and the item for a benchmark's question.
    texts = {i: _prose(rng, 60) + (" grobnik grobniks" * 6 if i % 4 == 0 else "") for i in range(200)}
    shared, item = _prose(rng, 50), _prose(rng, 30)
    texts |= {301: _prose(rng, 80) + " " + shared, 302: shared + " " + _prose(rng, 90), 303: _prose(rng, 70) + " " + item.upper() + " " + _prose(rng, 40),
              304: texts[1], 305: None, 306: "", 307: _prose(rng, 40_000)}
    rows = [(i, t, len(t or ""), *EXTRA) for i, t in texts.items()]
    rows += [rows[5], (None, texts[2], 0, *EXTRA)]
    spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, " + ", ".join(f"{c} string" for c in EXTRA)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts, shared


def test_every_stage_does_its_part(spark, tables, tmp_path):
    folder, texts, shared = tables
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, folder)
        if name != "tokens":
            assert made.columns == docs.columns
        made.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        rows = docs.collect()
        left[name] = {r["doc_id"]: r["text"] for r in rows}
        if name != "tokens":
            assert all(r[column] == column for r in rows for column in EXTRA)
        if name != "toxicity":
            assert len(rows) == len(left[name])
    clean = {i for i in texts if i >= 200 or i % 4}
    assert set(left["toxicity"]) - {None} == clean
    assert set(left["near_copies"]) == clean - {304, 306}
    cut = left["repeated_passages"]
    assert set(cut) == set(left["near_copies"]) and cut[305] == ""
    assert {i for i in cut if cut[i] != (texts[i] or "")} == {301, 302} and shared not in cut[301] + cut[302]
    assert set(left["decontamination"]) == set(cut) - {303}
    assert left["tokens"] == left["decontamination"]


def test_empty_documents(spark, tables):
    folder = tables[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.where("doc_id < 0"), folder).count() == 0, name
