"""Groups of documents with the same text, found by compressed radix tries.

Texts are dealt out by length and content hash, so equal texts meet in one task, where
their whole bytes go into a Patricia trie. The node in which a text ends stores the
largest id seen there and the number of rows. Every task first collapses the copies it
reads itself, so a text that a third of all rows share is sent once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm.frames import durable, map_batches, text_bytes

#: Bytes of labels that a task's trie holds; beyond it, whole subtrees are handed on.
TRIE_BYTES = 32 << 20
#: A group with over one in so many rows is joined by broadcast: there are fewer such groups than this.
HOT_SHARE = 1000

ENTRIES = pa.schema([("length", pa.int64()), ("digest", pa.binary()), ("text", pa.binary()), ("owner", pa.int64()), ("copies", pa.int64())])


def _shared(a: bytes, b: bytes, start: int) -> int:
    """How many first bytes `a` has in common with `b` from `start` on, by halving."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low:start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Byte strings, each with its largest owner (None is the least) and its number of copies."""

    def __init__(self) -> None:
        #: A node is [label, children by first byte, (owner, copies) or None].
        self.root: list = [b"", {}, None]
        #: Bytes held below each child of the root.
        self.held: dict[int, int] = {}

    def insert(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                self.held[text[0]] = self.held.get(text[0], 0) + len(text) - at + 200
            elif not text.startswith(child[0], at):
                cut = _shared(child[0], text, at)
                fork = [child[0][:cut], {child[0][cut]: child}, None]
                child[0] = child[0][cut:]
                child = node[1][text[at]] = fork
                self.held[text[0]] += 200
            node, at = child, at + len(child[0])
        if node[2]:
            known, before = node[2]
            owner, copies = known if owner is None else owner if known is None else max(known, owner), before + copies
        node[2] = owner, copies

    def size(self) -> int:
        return sum(self.held.values())

    def spill(self, leave: int = 0) -> Iterator[tuple[bytes, int | None, int]]:
        """Take out (text, owner, copies), largest subtree first, until `leave` bytes remain."""
        if not leave and self.root[2]:
            yield b"", *self.root[2]
            self.root[2] = None
        for first in sorted(self.held, key=self.held.get, reverse=True):
            if leave and self.size() <= leave:
                return
            todo = [(b"", self.root[1].pop(first))]
            del self.held[first]
            while todo:
                before, (label, children, end) = todo.pop()
                text = before + label
                if end:
                    yield text, *end
                todo += [(text, child) for child in children.values()]


def _packed(entries: Iterator[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
    """Record batches of about 4 MB."""
    rows, size = [], 0
    for text, owner, copies in entries:
        rows.append((len(text), hashlib.sha256(text).digest(), text, owner, copies))
        size += len(text)
        if size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), ENTRIES)], schema=ENTRIES)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), ENTRIES)], schema=ENTRIES)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct texts of a task; one that comes back after its subtree was spilled is sent again."""
    trie = Trie()
    for batch in batches:
        for owner, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            trie.insert(text.as_py().lower(), owner)
            if trie.size() > TRIE_BYTES:
                yield from _packed(trie.spill(TRIE_BYTES // 2))
    yield from _packed(trie.spill())


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The owners of all texts dealt to a task, which come sorted by length and digest.

    Once the next digest begins, all texts in the trie are complete and may be spilled.
    """
    def owners() -> Iterator[tuple[bytes, int | None, int]]:
        trie, last = Trie(), None
        for batch in batches:
            for digest, text, owner, copies in zip(*(batch.column(n) for n in ("digest", "text", "owner", "copies"))):
                if digest != last and trie.size() > TRIE_BYTES:
                    yield from trie.spill(TRIE_BYTES // 2)
                trie.insert(text.as_py(), owner.as_py(), copies.as_py())
                last = digest
        yield from trie.spill()

    for batch in _packed(owners()):
        yield batch.select(["digest", "owner", "copies"])


def text_owners(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(digest, owner, copies) for every distinct text: its SHA-256, largest id and number of rows."""
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text"))
    dealt = (rows.mapInArrow(_collapse, "length bigint, digest binary, text binary, owner bigint, copies bigint")
             .repartition("length", "digest").sortWithinPartitions("length", "digest"))
    return dealt.mapInArrow(_settle, "digest binary, owner bigint, copies bigint")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, owner, copies, digest) for every row of `docs`: which row its text is kept by.

    Texts are equal if they are identical once A-Z are lower-cased, and nothing else is;
    `digest` is the SHA-256 of that form. `owner` is the largest id with the text, and the
    row with that id stays. A null text equals an empty one. A null id owns a text only if
    all its rows have a null id. Rows that repeat an id together with its text are the same
    document written again: they count as copies and share the owner. An empty table gives
    an empty result; other columns are ignored.
    """
    shared = durable(text_owners(docs, id_column, text_column).where("copies > 1"))
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text"))

    def digests(batch: pa.RecordBatch) -> dict:
        made = [hashlib.sha256(text.as_py().lower()).digest() for text in batch.column("text")]
        return {"id": batch.column("id"), "digest": pa.array(made, pa.binary())}

    marked = map_batches(rows, digests, "id bigint, digest binary")
    least = docs.count() / HOT_SHARE
    hot = shared.where(F.col("copies") > least).select(F.col("digest").alias("hot"), F.col("owner").alias("hot_owner"), F.col("copies").alias("hot_copies"))
    rest = shared.where(F.col("copies") <= least).select(F.col("digest").alias("key"), "owner", "copies")
    # Rows of hot groups are done after the broadcast join; a key of their own spreads them over the next.
    sure = F.col("hot_copies").isNotNull()
    keyed = (marked.join(F.broadcast(hot), F.col("digest") == F.col("hot"), "left")
             .withColumn("own_key", F.when(sure, F.coalesce("id", F.lit(0)).cast("string").cast("binary")).otherwise(F.col("digest"))))
    alone = F.coalesce("hot_copies", "copies").isNull()
    return keyed.join(rest, F.col("own_key") == F.col("key"), "left").select(
        "id", F.when(alone, F.col("id")).when(sure, F.col("hot_owner")).otherwise(F.col("owner")).alias("owner"),
        F.coalesce("hot_copies", "copies", F.lit(1)).alias("copies"), "digest")
