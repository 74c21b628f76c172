"""Byte-pair encoding and decoding with a deterministic automaton.

The automaton has one state per token: the state reached after emitting it. It begins
with the bytes, each allowed after every other. Then the merges are applied one after the
other as gadgets. Merging `left right` into `pair`

* lets `pair` follow wherever `left` followed,
* lets `pair` be followed by whatever could follow `right`, and
* cuts the arc from `left` to `right`.

What is left after the last merge accepts exactly one token path for every byte string:
its encoding. The full table would hold an arc for each pair of tokens, billions for a
vocabulary of 50,000, so an arc's fate through the gadgets is worked out when a text first
needs it, and kept in the transition table.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm.frames import map_batches, text_bytes

#: How byte-level vocabularies cut a text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Where a blank is followed by more white space or ends the text.
CROWDED = re.compile(r" (?:\s|$)")
CHUNKS = re.compile(r" ?[^ ]+")
#: Encoded pieces and arcs that a worker keeps, some 40 MB; a full table starts over, which only costs time.
KEPT = 200_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Automaton:
    """Encodes texts to token ids and back; see the module's text for the construction."""

    def __init__(self, vocabulary: str):
        """vocabulary: the text of a tokenizer file with byte-level BPE and no normalizer."""
        spec = json.loads(vocabulary)
        symbols, ids = _byte_symbols(), spec["model"]["vocab"]
        if spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only plain byte-level vocabularies are supported")
        self.labels = {i: bytes(symbols[c] for c in token) for token, i in ids.items() if all(c in symbols for c in token)}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.labels |= {i: content.encode() for content, i in self.special.items()}
        self.step: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[int, int] = {}
        for step, merge in enumerate(spec["model"]["merges"], 1):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left + right]
            if pair in self.step:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.step[pair], self.parts[pair] = step, (ids[left], ids[right])
            self.merged[ids[left] << 32 | ids[right]] = step
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.last = len(self.merged) + 1
        self.arcs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self._lay_labels()

    def _lay_labels(self) -> None:
        """Chain the labels of tokens that some text can reach into a table of byte steps."""
        reached: dict[int, bool] = {}

        def reachable(token: int) -> bool:
            if token not in reached:
                parts = self.parts.get(token)
                reached[token] = parts is None or (
                    reachable(parts[0]) and reachable(parts[1]) and self._open(*parts, self.step[token]))
            return reached[token]

        self.follow: dict[int, int] = {}
        self.ends_here = [-1]
        self.shorter: dict[int, int] = {}
        special = set(self.special.values())
        for label, token in sorted((label, i) for i, label in self.labels.items() if i not in special and reachable(i)):
            node, inner = 0, -1
            for byte in label:
                step = node << 8 | byte
                if step not in self.follow:
                    self.follow[step] = len(self.ends_here)
                    self.ends_here.append(-1)
                node = self.follow[step]
                inner = self.ends_here[node] if self.ends_here[node] >= 0 else inner
            self.ends_here[node], self.shorter[token] = token, inner

    def __reduce__(self):
        raise TypeError("send the vocabulary's text to the tasks, not the automaton")

    def _open(self, state: int, token: int, before: int) -> bool:
        """Whether `token` may follow `state` once the gadgets numbered under `before` are in."""
        while self.merged.get(state << 32 | token, before) >= before:
            made, came = self.step.get(state, 0), self.step.get(token, 0)
            if made == came == 0:
                return True
            if made >= came:
                state, token, before = self.parts[state][1], self.parts[token][0] if made == came else token, made
            else:
                token, before = self.parts[token][0], came + 1
        return False

    def _arc(self, state: int, token: int) -> bool:
        key = state << 32 | token
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) >= KEPT:
                self.arcs.clear()
            known = self.arcs[key] = self._open(state, token, self.last)
        return known

    def _longest(self, piece: bytes, start: int) -> int:
        node, best, follow, ends_here = 0, -1, self.follow, self.ends_here
        for byte in piece[start:]:
            node = follow.get(node << 8 | byte)
            if node is None:
                break
            if ends_here[node] >= 0:
                best = ends_here[node]
        return best

    def _path(self, piece: bytes) -> list[int]:
        """The one path of open arcs that spells the piece; longer tokens are tried first."""
        path: list[int] = []
        start, token = 0, self._longest(piece, 0)
        dead: set[tuple[int, int]] = set()
        labels, shorter, arcs = self.labels, self.shorter, self.arcs
        while True:
            while token >= 0:
                if not path:
                    open_ = True
                elif (open_ := arcs.get(path[-1] << 32 | token)) is None:
                    open_ = self._arc(path[-1], token)
                if open_ and not (dead and (start, token) in dead):
                    break
                token = shorter[token]
            if token >= 0:
                path.append(token)
                start += len(labels[token])
                if start == len(piece):
                    return path
                token = self._longest(piece, start)
            else:
                last = path.pop()
                start -= len(labels[last])
                dead.add((start, last))
                token = shorter[last]

    def _keep(self, part: str, packed: bytes) -> bytes:
        if len(part) <= 64:
            if len(self.known) >= KEPT:
                self.known.clear()
            self.known[part] = packed
        return packed

    def _piece(self, piece: str) -> bytes:
        return self.known.get(piece) or self._keep(piece, array("I", self._path(piece.encode())).tobytes())

    def _chunk(self, chunk: str) -> bytes:
        pieces = PIECES.findall(chunk)
        return self._piece(chunk) if len(pieces) == 1 else self._keep(chunk, b"".join(map(self._piece, pieces)))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        known, make = self.known.get, self._chunk
        for part in self.cut.split(text) if self.cut and self.cut.search(text) else (text,):
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
            elif CROWDED.search(part):
                out += map(self._piece, PIECES.findall(part))
            elif part:
                # A blank before a visible character always opens a piece, so cut there.
                out += [known(x) or make(x) for x in CHUNKS.findall(part)]
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The labels along the path of ids; ids without a label emit nothing."""
        ids = array("I", packed)
        try:
            labels = b"".join(map(self.labels.__getitem__, ids))
        except KeyError:
            labels = b"".join(self.labels.get(i, b"") for i in ids)
        return labels.decode("utf-8", "replace")


def _read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _automaton(vocabulary: str) -> Automaton:
    """Built once in every worker, however many tasks it runs."""
    return Automaton(vocabulary)


def _on_tasks(rows: DataFrame, vocabulary_path: str, work, schema: str) -> DataFrame:
    """Run `work(automaton, batch)`; the vocabulary file, fixed in size, is broadcast as text."""
    vocabulary = rows.sparkSession.sparkContext.broadcast(_read_vocabulary(vocabulary_path))
    return map_batches(rows, lambda batch: work(_automaton(vocabulary.value), batch), schema, slice_rows=1000)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def encode(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids): each text's token ids, packed as little-endian unsigned 32-bit integers.

    Special tokens written out in a text become their ids. Null and empty texts have no
    ids. Repeated rows are encoded each; an empty table gives an empty result; other
    columns are ignored. The path is read on the machine that starts the job.
    """
    def work(automaton: Automaton, batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        return {"id": batch.column("id"), "ids": pa.array(map(automaton.encode, texts), pa.binary())}

    return _on_tasks(_texts(docs, id_column, text_column), vocabulary_path, work, "id bigint, ids binary")


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """(id, ids, text): what packed token ids spell; null ids spell an empty text."""
    def work(automaton: Automaton, batch: pa.RecordBatch) -> dict:
        texts = [automaton.decode(x or b"") for x in batch.column("ids").to_pylist()]
        return {"id": batch.column("id"), "ids": batch.column("ids"), "text": pa.array(texts, pa.string())}

    return _on_tasks(encoded.select("id", "ids"), vocabulary_path, work, "id bigint, ids binary, text string")


def round_trip(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids, text): what `encode` and then `decode` give, with one pass through a worker instead of two."""
    def work(automaton: Automaton, batch: pa.RecordBatch) -> dict:
        ids = [automaton.encode(x) for x in batch.column("text").to_pylist()]
        return {"id": batch.column("id"), "ids": pa.array(ids, pa.binary()), "text": pa.array(map(automaton.decode, ids), pa.string())}

    return _on_tasks(_texts(docs, id_column, text_column), vocabulary_path, work, "id bigint, ids binary, text string")
