"""Remove passages that also occur elsewhere in the corpus, found by shared anchors.

A passage counts as repeated if a window of `window` consecutive words starts in two
places. Hashing every window would shuffle a row per word. Instead shorter runs of words,
the anchors, are hashed only at positions that a difference cover selects: for any two
positions there is a shift below the cover's period that takes both onto the cover, so
two equal windows always contain an equal anchor at the same place. Only windows around a
repeated anchor are extended to their full length and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwash.llm.frames import map_batches, text_bytes
from lotwash.llm.word_hashes import run_hashes, word_hashes

WINDOW_WORDS = 35
#: Every residue modulo 21 is the difference of two of these positions.
PERIOD = 21
COVER = (3, 6, 7, 12, 14)


def _anchors(window: int):
    cover = np.isin(np.arange(PERIOD), COVER)

    def work(batch: pa.RecordBatch) -> dict:
        found = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            if len(words := text.split()) >= window:
                runs = run_hashes(word_hashes(words), window - PERIOD + 1)
                at = np.flatnonzero(np.resize(cover, len(runs)))
                found.append((runs[at].view(np.int64), np.full(len(at), key), at))
        hashes, keys, places = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return {"hash": pa.array(hashes, pa.int64()), "key": pa.array(keys, pa.int64()), "at": pa.array(places, pa.int32())}

    return work


def _windows(window: int):
    def work(batch: pa.RecordBatch) -> dict:
        found = []
        for key, text, anchors in zip(*(batch.column(n).to_pylist() for n in ("key", "text", "places"))):
            hashes = word_hashes(text.split())
            runs = run_hashes(hashes, window)
            inside = np.zeros(len(hashes) + 1, np.int64)
            inside[np.asarray(anchors) + 1] = 1
            inside = np.cumsum(inside)
            at = np.flatnonzero(inside[PERIOD:PERIOD + len(runs)] > inside[:len(runs)])
            found.append((runs[at].view(np.int64), np.full(len(at), key), at))
        hashes, keys, places = map(np.concatenate, zip(*found))
        return {"hash": pa.array(hashes, pa.int64()), "key": pa.array(keys, pa.int64()), "at": pa.array(places, pa.int32())}

    return work


def _rest(window: int, columns: list[str]):
    def work(batch: pa.RecordBatch) -> dict:
        totals, removed, kept = [], [], []
        for text, copies, places in zip(*(batch.column(n).to_pylist() for n in ("_repeats_text", "_repeats_copies", "_repeats_places"))):
            words = text.split()
            if copies > 1 and len(words) >= window:
                left = []
            elif places:
                edges = np.zeros(len(words) + 1, np.int64)
                at = np.asarray(places)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            else:
                left = words
            totals.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(text.decode("utf-8", "replace") if len(left) == len(words) else b" ".join(left).decode("utf-8", "replace"))
        made = {"n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())}
        return {name: batch.column(name) for name in columns} | made

    return work


def _found_twice(places: DataFrame) -> DataFrame:
    """(key, places): where each text holds a hash that occurs more than once.

    The counts are combined before their shuffle, and adaptive execution can split the
    join, so a passage that a third of all texts share gathers in no single task.
    """
    twice = places.groupBy("hash").count().where("count > 1").select("hash")
    return places.join(twice, "hash").groupBy("key").agg(F.collect_list("at").alias("places"))


def without_repeats(docs: DataFrame, text_column: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The other columns of `docs`, plus n_words, n_removed and kept: the text without repeats.

    Every word inside a window of `window` words that starts anywhere else too, in the same
    text or another, is removed; all copies go, not all but one. What is left of a text is
    joined by one blank; a text that loses nothing stays as it is. Texts shorter than a
    window, empty and null texts lose nothing; a null text becomes an empty one. Repeated
    rows are copies of each other. An empty table gives an empty result. Existing columns
    named n_words, n_removed or kept are replaced. Texts and passages are told apart by
    64-bit hashes.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs {PERIOD} words or more")
    key = F.xxhash64(text_bytes(text_column))
    # Exact copies count once from here on: their number alone decides that they go.
    texts = (docs.select(key.alias("key"), text_bytes(text_column).alias("text"))
             .groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies")))
    place = "hash bigint, key bigint, at int"
    anchors = _found_twice(map_batches(texts, _anchors(window), place))
    windows = _found_twice(map_batches(texts.join(anchors, "key"), _windows(window), place))

    # The other columns meet the texts where these already lie, so no text is moved again.
    others = docs.drop(text_column, "n_words", "n_removed", "kept")
    found = texts.join(windows, "key", "left").select(
        F.col("key").alias("_repeats_key"), F.col("text").alias("_repeats_text"), F.col("copies").alias("_repeats_copies"), F.col("places").alias("_repeats_places"))
    rows = docs.select(*others.columns, key.alias("_repeats_of"))
    schema = StructType([*others.schema.fields]).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return map_batches(rows.join(found, F.col("_repeats_of") == F.col("_repeats_key")).drop("_repeats_of", "_repeats_key"), _rest(window, others.columns), schema)
