"""Near-copies by SimHash, linked through a Gray-ordered index of fingerprints.

A document's fingerprint is the bitwise majority over the hashes of its word shingles.
Equal fingerprints collapse to one row first, so thousands of exact copies cost no more
than one. Fingerprints within `max_bits` of each other agree on at least one of
`max_bits + 1` bit blocks, so routing every fingerprint by each of its blocks brings all
links together without comparing everything. Inside a route the fingerprints are sorted
by Gray rank, which puts similar bit patterns side by side; groups of neighbours factor
out the bits they share, and two groups whose shared bits already differ in more than
`max_bits` places are dismissed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm.components import components
from lotwash.llm.frames import durable, map_batches, text_bytes, unused

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints of one route that a single task compares; larger routes are cut into tiles.
ROUTE_ROWS = 8192
#: Fingerprints in a leaf of the index, and nodes under each upper node.
LEAF = 32
FAN_OUT = 8


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's lower-cased (A-Z) word shingles, repeats included.

    Fewer words than a shingle count as one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[shingle_words - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)), ">u8", len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the trees of linked rows; `root` stays flat."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def index_links(values: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows within `max_bits` of each other, at most one per row.

    Level by level from the top, pairs of index nodes are kept only while the bits that
    both nodes fix for all rows beneath them differ in at most `max_bits` places.
    """
    order = np.argsort(_gray_rank(values), kind="stable")
    rows = values[order]
    levels = []
    ones = zeros = rows
    width = LEAF
    while len(ones) > 1 or not levels:
        cuts = np.arange(0, len(ones), width)
        ones, zeros = np.bitwise_and.reduceat(ones, cuts), np.bitwise_or.reduceat(zeros, cuts)
        levels.append((ones, ~(ones ^ zeros)))
        width = FAN_OUT
    left = right = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        pattern, fixed = levels[depth]
        if depth < len(levels) - 1:
            step = np.arange(FAN_OUT)
            grid = (len(left), FAN_OUT, FAN_OUT)
            left, right = (np.broadcast_to((left[:, None] * FAN_OUT + step)[:, :, None], grid).ravel(),
                           np.broadcast_to((right[:, None] * FAN_OUT + step)[:, None, :], grid).ravel())
            there = (left <= right) & (right < len(pattern))
            left, right = left[there], right[there]
        apart = np.bitwise_count((pattern[left] ^ pattern[right]) & fixed[left] & fixed[right])
        left, right = left[apart <= max_bits], right[apart <= max_bits]
    root = np.arange(len(rows))
    step = np.arange(LEAF)
    for at in range(0, len(left), 1024):
        a = left[at:at + 1024, None] * LEAF + step
        b = right[at:at + 1024, None] * LEAF + step
        last = len(rows) - 1
        near = np.bitwise_count(rows[np.minimum(a, last)][:, :, None] ^ rows[np.minimum(b, last)][:, None, :]) <= max_bits
        i, j, k = np.nonzero(near & (a <= last)[:, :, None] & (b <= last)[:, None, :])
        _merge(root, a[i, j], b[i, k])
    linked = np.flatnonzero(root != np.arange(len(rows)))
    return order[linked], order[root[linked]]


def _route_links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        route = None

        def close() -> Iterator[pa.RecordBatch]:
            values = np.unique(np.concatenate(held))
            if len(values) > 1:
                a, b = index_links(values, max_bits)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.stack([batch.column(n).to_numpy() for n in ("route", "tile")])
            prints = batch.column("print").to_numpy().view(np.uint64)
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(prints)]):
                if end == start:
                    continue
                if route is not None and route != tuple(keys[:, start]):
                    yield from close()
                    held.clear()
                route = tuple(keys[:, start])
                held.append(prints[start:end])
        if held:
            yield from close()

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `print` within `max_bits` bits.

    A route that holds more than ROUTE_ROWS fingerprints is cut into slices, and every
    pair of slices becomes a tile of its own, so no task gathers a crowded route.
    """
    blocks = max_bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = [F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) * blocks + i
            for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    routed = prints.select("print", F.explode(F.array(*keys)).alias("route"))
    crowded = (routed.groupBy("route").count().where(F.col("count") > ROUTE_ROWS)
               .select("route", F.ceil(F.col("count") / ROUTE_ROWS).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("print"), F.col("slices")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("slices") - 1),
                        lambda other: F.least(own, other) * F.col("slices") + F.greatest(own, other))
    tiled = (routed.join(crowded, "route", "left")
             .select("route", "print", F.explode(F.when(F.col("slices").isNull(), F.array(F.lit(0))).otherwise(tiles)).alias("tile")))
    return (tiled.repartition("route", "tile").sortWithinPartitions("route", "tile")
            .mapInArrow(_route_links(max_bits), "a bigint, b bigint"))


def _fingerprints(rows: DataFrame, keys: list[str], shingle_words: int) -> DataFrame:
    """The bigint columns `keys` and the fingerprint `print` of every row's text."""
    def hashed(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        values = np.fromiter((fingerprint(x, shingle_words) for x in texts), np.uint64, len(texts))
        return {n: batch.column(n) for n in keys} | {"print": values.view(np.int64)}

    return durable(map_batches(rows, hashed, ", ".join(f"{n} bigint" for n in [*keys, "print"])))


def _groups(hashes: DataFrame, max_bits: int) -> DataFrame:
    """(print, first_id, root) for every distinct fingerprint; root is the same within a group."""
    prints = hashes.groupBy("print").agg(F.min("id").alias("first_id"))
    return durable(prints.join(components(link_fingerprints(prints, max_bits)), prints["print"] == F.col("node"), "left")
                   .select("print", "first_id", F.coalesce("component", "print").alias("root")))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, print, component): every document's fingerprint and group of near-copies.

    Documents whose fingerprints differ in at most `max_bits` bits are linked, and links
    carry on from document to document; `component` is the smallest id in the group.
    Null, empty and blank texts share fingerprint zero, which is linked like any other.
    Rows that repeat an id stay separate rows of one group if their texts are near. A null
    id is a row like any other but never names a group, unless the group has no other id.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text"))
    hashes = _fingerprints(rows, ["id"], shingle_words)
    groups = _groups(hashes, max_bits)
    names = groups.groupBy("root").agg(F.min("first_id").alias("component"))
    return (hashes.join(groups.join(names, "root").select("print", "component"), "print")
            .select("id", "print", "component"))


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every group of near-copies, with all its columns: the one with the smallest id.

    Rows are told apart by their place in the files, so `docs` must come straight from
    Parquet. Of rows that repeat the smallest id, one stays. A row with a null id stays only
    if its group has no other id. An empty table gives an empty result.
    """
    file, place = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), file.alias("file"), place.alias("place"), text_bytes(text_column).alias("text"))
    hashes = _fingerprints(rows, ["id", "file", "place"], shingle_words)
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "file", "place")
    firsts = hashes.groupBy("print").agg(F.min(order).alias("first"))
    in_file, at_place, kept_file, kept_place = unused(docs, "in_file", "at_place", "kept_file", "kept_place")
    kept = (firsts.join(_groups(hashes, max_bits).select("print", "root"), "print").groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.file").alias(kept_file), F.col("first.place").alias(kept_place)))
    return (docs.withColumns({in_file: file, at_place: place})
            .join(kept, (F.col(in_file) == F.col(kept_file)) & (F.col(at_place) == F.col(kept_place)), "left_semi").drop(in_file, at_place))
