"""Ranked lexical search: the documents that match each of a set of texts best.

A document's score for a text is the sum, over the text's terms, of the term's weight
times its impact, which grows with its occurrences and falls with the document's length.
Every task lays the grid of terms and its own documents out as a K2-treap: a quadtree that
stores only cells with an occurrence, each with the largest impact below it. A search
follows the paths of all its terms' rows at once. The sum of their cells' maxima bounds
the score of every document in a range, so ranges are opened best first, and those that
can't reach the best scores found so far are never opened.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwash.llm.frames import durable, map_batches, text_bytes

#: Terms are runs of letters, digits and everything outside ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Documents in one treap.
BLOCK = 1 << 13
#: Ranges that a search opens at a time.
WAVE = 256
#: Bytes of searched texts handled in one pass over the documents; more take more passes.
ITEM_BYTES = 16 << 20


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def _spread(x: np.ndarray) -> np.ndarray:
    """The low 31 bits of x, each followed by a zero bit."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class Treap:
    """The cells of a square grid, halved both ways down to single values.

    Cells are numbered from the root on, level by level. `peak` is the largest value below
    a cell, `mask` has a bit for each quarter that isn't empty, and `first` is the number of
    its first child; the others follow it. The last entry, which -1 reaches, is an empty cell.
    """

    #: How many quarters of a mask come before quarter q.
    BEFORE = np.array([[(m & ((1 << q) - 1)).bit_count() for q in range(4)] for m in range(16)])

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, depth: int):
        self.depth = depth
        code = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(code)
        code, peak = code[order], values[order]
        levels = [(peak, np.zeros(len(peak), np.int64), np.zeros(len(peak), np.int64))]
        for _ in range(depth):
            above = code >> np.uint64(2)
            first = np.flatnonzero(np.concatenate(([True], above[1:] != above[:-1]))) if len(above) else np.zeros(0, np.int64)
            if len(above):
                mask = np.bitwise_or.reduceat(1 << (code & np.uint64(3)).astype(np.int64), first)
                peak = np.maximum.reduceat(peak, first)
            code = above[first]
            levels.append((peak, mask if len(above) else first, first))
        levels.reverse()
        starts = np.cumsum([len(level[0]) for level in levels])
        self.peak = np.concatenate([level[0] for level in levels] + [np.zeros(1, np.int64)])
        self.mask = np.concatenate([level[1] for level in levels] + [np.zeros(1, np.int64)])
        self.first = np.concatenate([level[2] + start for level, start in zip(levels, starts)] + [np.zeros(1, np.int64)])

    def below(self, cells: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The given quarter of each cell; -1 if it is empty."""
        mask = self.mask[cells]
        return np.where(mask >> quarter & 1, self.first[cells] + self.BEFORE[mask, quarter], -1)

    def search(self, rows: np.ndarray, times: np.ndarray, wanted: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """(columns, sums): every column that may be among the `wanted` best, and no worse than `bar`.

        A column's sum is over the given rows, each counted `times`.
        """
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        bound = np.array([self.peak[0 if len(self.peak) > 1 else -1] * times.sum()])
        start, level, cells = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64)
        while len(bound):
            open_ = np.argpartition(-bound, WAVE)[:WAVE] if len(bound) > WAVE else np.arange(len(bound))
            down = self.depth - 1 - level[open_]
            if self.depth:
                quarter = (rows >> down[:, None] & 1) << 1
                halves = np.concatenate([self.below(cells[open_], quarter), self.below(cells[open_], quarter | 1)])
                starts = np.concatenate([start[open_], start[open_] + (1 << down)])
                deeper = np.tile(level[open_] + 1, 2)
            else:
                halves, starts, deeper = cells[open_], start[open_], level[open_]
            reach = self.peak[halves] @ times
            done = (deeper == self.depth) & (reach > 0)
            if done.any():
                columns, sums = np.concatenate([columns, starts[done]]), np.concatenate([sums, reach[done]])
                if len(sums) >= wanted:
                    bar = max(bar, np.partition(sums, -wanted)[-wanted])
                    columns, sums = columns[sums >= bar], sums[sums >= bar]
            rest = np.ones(len(bound), bool)
            rest[open_] = False
            rest &= bound >= bar
            more = (deeper < self.depth) & (reach > 0) & (reach >= bar)
            bound, start, level = (np.concatenate([a[rest], b[more]]) for a, b in ((bound, reach), (start, starts), (level, deeper)))
            cells = np.concatenate([cells[rest], halves[more]])
        return columns, sums


@dataclass
class Queries:
    """One pass's texts: `rows` numbers their terms, `items` has each text's rows and repeats."""

    rows: dict[bytes, int]
    items: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray | None = None
    #: Documents with a term, and all their terms.
    documents: int = 0
    words: int = 0


def _queries(texts: list[bytes]) -> Queries:
    rows: dict[bytes, int] = {}
    items = []
    for text in texts:
        counted = Counter(terms_of(text))
        items.append((np.array([rows.setdefault(t, len(rows)) for t in counted], np.int64), np.array(list(counted.values()), np.int64)))
    return Queries(rows, items)


def _postings(docs: DataFrame, queries: Queries) -> DataFrame:
    """(id, n_terms, terms, counts): each text's number of terms, and those that are searched for."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.rows)

    def count(batch: pa.RecordBatch) -> dict:
        known = shared.value.get
        sizes, terms, counts = [], [], []
        for text in batch.column("text"):
            found = terms_of(text.as_py())
            sizes.append(len(found))
            counted = Counter(map(known, found))
            counted.pop(None, None)
            terms.append(list(counted))
            counts.append(list(counted.values()))
        return {"id": batch.column("id"), "n_terms": pa.array(sizes, pa.int64()),
                "terms": pa.array(terms, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int32()))}

    return durable(map_batches(docs, count, "id bigint, n_terms bigint, terms array<int>, counts array<int>"))


def _best(queries: Queries, wanted: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, doc, score): the best documents of one task for every text."""
    nobody = np.iinfo(np.int64).max  # a null id, behind all others
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.items)

    def search(block: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(block)
        docs = table.column("id").fill_null(nobody).to_numpy()
        sizes = table.column("n_terms").to_numpy()
        terms, counts = (np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column(n).chunks]).astype(np.int64) for n in ("terms", "counts"))
        column = np.repeat(np.arange(len(docs)), np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in table.column("terms").chunks]))
        length = 75 + 25 * sizes * queries.documents // max(1, queries.words)
        impact = queries.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[column]))
        treap = Treap(terms, column, impact, max(len(docs) - 1, len(queries.rows) - 1, 0).bit_length())
        for i, (rows, times) in enumerate(queries.items):
            known, scores = best[i]
            found, sums = treap.search(rows, times, wanted, scores.min() if len(scores) >= wanted else 1)
            known, scores = np.concatenate([known, docs[found]]), np.concatenate([scores, sums])
            first = np.lexsort((known, -scores))[:wanted]
            best[i] = known[first], scores[first]

    block: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block.append(batch.slice(at, BLOCK))
            if sum(b.num_rows for b in block) >= BLOCK:
                search(block)
                block = []
    if block:
        search(block)
    docs = np.concatenate([b[0] for b in best])
    yield pa.RecordBatch.from_arrays([
        pa.array(np.repeat(np.arange(len(best)), [len(b[0]) for b in best])), pa.array(docs, mask=docs == nobody),
        pa.array(np.concatenate([b[1] for b in best]))], ["item", "doc", "score"])


def _first(rows: DataFrame, keys: list[str], wanted: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def _search_pass(docs: DataFrame, items: list, wanted: int) -> DataFrame:
    spark = docs.sparkSession
    queries = _queries([bytes(r["text"]) for r in items])
    postings = _postings(docs, queries)
    totals = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    queries.documents, queries.words = totals[0], totals[1] or 0
    holding = np.zeros(len(queries.rows), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    queries.weights = np.array([math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    shared = spark.sparkContext.broadcast(queries)
    found = postings.mapInArrow(lambda batches: _best(shared.value, wanted, batches), "item bigint, doc bigint, score bigint")
    # First among slices of the documents, so that no task gets the candidates of all tasks for a text.
    few = _first(_first(found.withColumn("slice", F.pmod(F.xxhash64("doc"), F.lit(64))), ["item", "slice"], wanted), ["item"], wanted)
    names = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(items)], "item bigint, item_id bigint")
    return few.join(F.broadcast(names), "item").select("item_id", "rank", F.col("doc").alias("id"), "score")


def search(docs: DataFrame, items: DataFrame, wanted: int = 20, id_column: str = "doc_id", text_column: str = "text",
           item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(item_id, rank, id, score): the `wanted` best documents for the text of every item.

    Scores are whole numbers above 0; of equal ones the smaller id comes first, null ids
    last. Items and documents without a term (null, empty or only punctuation) match
    nothing. Repeated documents are ranked each; an item repeated with the same text is
    searched for once, with another text once for each. Empty tables give an empty result;
    other columns are ignored.

    The searched texts are read in parts of ITEM_BYTES, each with one pass over the
    documents. What a pass sends to the tasks and to the driver grows with that part only.
    """
    texts = (items.select(F.col(item_id_column).cast("bigint").alias("id"), text_bytes(item_text_column).alias("text"))
             .where(F.octet_length("text") > 0).distinct())
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text"))
    passes = math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES)
    found = rows.sparkSession.createDataFrame([], "item_id bigint, rank int, id bigint, score bigint")
    for k in range(passes):
        part = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        found = found.union(_search_pass(rows, part, wanted))
    return found
