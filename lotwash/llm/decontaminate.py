"""Find benchmark items inside documents, with built-in DataFrame functions only.

Every document is read as a sequence of lower-case words, and every run of as many words
as a benchmark item has is a window that may hold the item. Windows that share no word
shingle with any item can't be similar to one, so only the others get a SimHash
fingerprint. Fingerprints are compared through a multi-index: they are cut into one bit
block more than the radius, so two fingerprints within the radius agree on at least one
whole block, and none is missed. What the index finds is then verified by the exact
similarity of the two shingle bags.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bits that fingerprints of bags with similarity 0.8 may differ in: 10 on average, this at most.
RADIUS = 19


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(words: str, size: int) -> Column:
    """Hashes of all runs of `size` words in order; fewer words make one shingle."""
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))),
                       lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(size)]))
    return F.when(F.size(words) > 0, runs)


def _fingerprint(hashes: str) -> Column:
    """Bitwise majority of 64-bit hashes; zero if there are none.

    It is never null, so that no null check repeats its work elsewhere in a plan.
    """
    def bit(place: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, place).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).otherwise(F.lit(0).cast("bigint"))

    bits = F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda all_, place: all_.bitwiseOR(bit(place)))
    return F.coalesce(bits, F.lit(0).cast("bigint"))


def _blocks(fingerprint: str, radius: int) -> Column:
    """(block, bits) for each of the radius + 1 blocks of the multi-index."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("bits"))
                     for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_id_column: str = "item_id", item_text_column: str = "text", shingle_words: int = SHINGLE_WORDS,
                         similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """(id, item_id, start, similarity) for every document and benchmark item that it holds.

    `start` is the first word, counted from 0, of the window that matches the item best
    (the first of equals). Words are runs of letters and digits in lower case, so case,
    punctuation and white space make no difference. Similarity is the shared part of the
    two bags of word shingles, repeats counted. Null and wordless texts hold nothing and
    are held nowhere. An item of fewer words than a shingle is found where all its words
    stand in a row. Repeated documents are reported each, repeated items once. Empty
    tables give an empty result; other columns are ignored.
    """
    items = (benchmark.select(F.col(item_id_column).alias("item_id"), _words(F.col(item_text_column)).alias("words"))
             .where(F.size("words") > 0).distinct()
             .select("item_id", F.size("words").alias("length"), _shingles("words", shingle_words).alias("item_shingles"))
             .withColumn("item_print", _fingerprint("item_shingles")))
    text_key = F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))
    texts = docs.where(F.col(text_column).isNotNull()).select(text_key.alias("key"), _words(F.col(text_column)).alias("words"))

    seeds = items.select("length", F.posexplode("item_shingles").alias("offset", "shingle")).distinct()
    # Items shorter than a shingle are one run of their own length, so documents are cut into such runs too.
    short = [r["length"] for r in items.where(F.col("length") < shingle_words).select("length").distinct().collect()]
    runs = [texts.select("key", F.posexplode(_shingles("words", size)).alias("at", "shingle")) for size in (shingle_words, *short)]
    hits = (reduce(DataFrame.union, runs)
            .join(bounded_broadcast(seeds, seeds.count()), "shingle")
            .select("key", F.struct(F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "length").alias("window"))
            .groupBy("key").agg(F.collect_set("window").alias("windows")))
    windows = (texts.join(hits, "key").select("key", "words", F.explode("windows").alias("window"))
               .select("key", "window.*", F.slice("words", F.col("window.start") + 1, F.col("window.length")).alias("words"))
               .dropDuplicates(["key", "start", "length"])
               .select("key", "start", "length", _shingles("words", shingle_words).alias("shingles"))
               .withColumn("print", _fingerprint("shingles")))
    index = items.select("item_id", "length", "item_shingles", "item_print", F.inline(_blocks("item_print", radius)))
    pairs = (windows.select("*", F.inline(_blocks("print", radius))).join(bounded_broadcast(index, index.count()), ["length", "block", "bits"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
             .dropDuplicates(["key", "start", "length", "item_id"]))

    def side(hashes: str, ours: int) -> Column:
        return F.transform(hashes, lambda h: F.struct(h.alias("shingle"), F.lit(ours).alias("ours"), F.lit(1 - ours).alias("theirs")))

    matches = (pairs.select("key", "start", "length", "item_id", F.inline(F.concat(side("shingles", 1), side("item_shingles", 0))))
               .groupBy("key", "start", "length", "item_id", "shingle").agg(F.sum("ours").alias("ours"), F.sum("theirs").alias("theirs"))
               .groupBy("key", "start", "length", "item_id")
               .agg((F.sum(F.least("ours", "theirs")) / F.sum(F.greatest("ours", "theirs"))).alias("similarity"))
               .where(F.col("similarity") >= similarity)
               .groupBy("key", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")))
    return (docs.select(F.col(id_column).alias("id"), text_key.alias("key")).join(matches, "key")
            .select("id", "item_id", (-F.col("best.back")).alias("start"), F.col("best.similarity").alias("similarity")))
