"""Pack tokenized documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths). Pieces are placed longest first; among the open
sequences that can take a piece under every capacity, the one is chosen whose
remaining room, after the piece, is smallest (``rule="norm"``), or whose room
points most in the direction of the piece's demands (``rule="dot"``).
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pinledger.llm.arrow_texts import bounded_slices

CACHED_CHUNKS = 1_500_000  # per Python worker; a full cache starts anew
BLOCK_PIECES = 12_000  # documents packed together; larger blocks fill slightly better and take longer
LEAST_BYTES = 4 << 20  # smaller partitions are joined, as each begins sequences of its own
BLOCK_TOKENS = 8_000_000  # a block also ends here, so that a task holds a bounded number of token ids

#: ``ids`` are little-endian unsigned 32-bit integers, one after another.
PACKED = ("doc_id long, piece int, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long")

#: From the lengths of some documents to their pieces: document, start, length, sequence and offset there.
Layout = Callable[[np.ndarray], tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most. By default only tokens bind: the others follow from them."""
    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


#: The vocabularies that ``ChunkEncoder`` may encode chunk by chunk split texts so: contractions, runs of
#: letters, single digits and runs of other signs, none of them across white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class _ChunkIds(dict):
    """Token ids of chunks of text; a chunk that is asked for the first time is encoded.

    Signs at the end of a word are a token run of their own, so both parts are looked up
    alone. A word of Latin letters is one token run that normalizing leaves as it is, so
    it goes straight to the vocabulary's merges.
    """
    _SIGNS = b"!#$%&)*,.:;?"

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        small = {chr(c): chr(c).lower() for c in range(0x180) if chr(c).isalpha() and len(chr(c).lower()) == 1}
        self._spelling = {ord(c): spelled(low)[0][0] for c, low in small.items()}
        self._latin, self._tokenizer, self._merges = frozenset(small), tokenizer, tokenizer.model

    def __missing__(self, chunk: bytes) -> bytes:
        word = chunk.rstrip(self._SIGNS)
        if word and word != chunk and word.isascii() and word[-1:].isalnum():
            ids = self[word] + self[chunk[len(word):]]
        elif self._latin.issuperset(text := chunk.decode()):
            ids = array("I", [t.id for t in self._merges.tokenize(text.translate(self._spelling))]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[chunk] = ids
        return ids


class ChunkEncoder:
    """Token ids of UTF-8 texts as packed 32-bit integers.

    Where the vocabulary has no token across white space and ignores case, each chunk
    between spaces is encoded once, in lower case, and remembered. Other vocabularies
    encode whole texts.
    """
    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self._tokenizer.to_str())
        in_chunks = json.dumps(WORD_PATTERN) in json.dumps(parts["pre_tokenizer"]) \
            and '"Lowercase"' in json.dumps(parts["normalizer"])
        self._known = _ChunkIds(self._tokenizer) if in_chunks else None

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if self._known is None:
            found = self._tokenizer.encode_batch([t.decode() for t in texts], add_special_tokens=False)
            return [array("I", e.ids).tobytes() for e in found]
        if len(self._known) > CACHED_CHUNKS:
            self._known.clear()
        return [self._encoded(t) for t in texts]

    def _encoded(self, text: bytes) -> bytes:
        if b"<|" in text:  # the names of special tokens keep their case and may hold signs
            return array("I", self._tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()
        if b"\xcc" not in text:  # combining marks, which don't join all small letters that they join as capitals
            text = text.lower()
        return b"".join(map(self._known.__getitem__, text.split()))


_encoders: dict[str, ChunkEncoder] = {}


def pack_in_tasks(docs: DataFrame, tokenizer: str, end_id: int, layout: Layout) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them where they are tokenized, in blocks of bounded size.

    A document is its token ids followed by ``end_id``; NULL and empty texts have that one
    alone. Token ids are never shuffled, and no task grows with the corpus.
    """
    fields = to_arrow_schema(StructType.fromDDL(PACKED))
    end = np.array([end_id], "<u4").tobytes()
    narrow = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = narrow.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    narrow = narrow.coalesce(1 + size // LEAST_BYTES)

    def packed(keys: list[int], encoded: list[bytes], first: int) -> pa.RecordBatch:
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        doc, start, length, sequence, offset = layout(lengths)
        order = np.lexsort((start, doc))
        doc, start, length = doc[order], start[order], length[order]
        piece = np.arange(len(doc)) - np.searchsorted(doc, doc)
        ends = np.concatenate(([0], np.cumsum(4 * length))).astype(np.int32)
        ids = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(encoded))])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), ids,
             pa.array(lengths[doc]), pa.array(first + sequence[order]), pa.array(offset[order])], schema=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _encoders:
            _encoders[tokenizer] = ChunkEncoder(tokenizer)
        keys, encoded, size, first = [], [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for begin, stop in bounded_slices(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)):
                part = batch.slice(begin, stop - begin)
                keys += part.column(0).to_pylist()
                encoded += [ids + end for ids in _encoders[tokenizer].encode(part.column(1).cast(pa.binary()).to_pylist())]
                size += sum(map(len, encoded[-len(part):]))
                if size >= 4 * BLOCK_TOKENS or len(keys) >= BLOCK_PIECES:
                    yield from _slices(packed(keys, encoded, first))
                    keys, encoded, size, first = [], [], 0, first + (1 << 32)
        if keys:
            yield from _slices(packed(keys, encoded, first))

    return narrow.mapInArrow(run, PACKED)


def _slices(batch: pa.RecordBatch, rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """The rows in batches that stay small on the way to Spark."""
    for begin in range(0, len(batch), rows):
        yield batch.slice(begin, rows)


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "norm",
             weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; ties go to the sequence opened first."""
    limits, weight = capacity.vector(), np.array(weights)
    if len(lengths) and (lengths.max() > limits[0] or float(lengths.max()) ** 2 > limits[2]):
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    smallest = lengths.min() if len(lengths) else 0
    room, names, opened = np.zeros((len(lengths), 3)), np.zeros(len(lengths), np.int64), 0
    total, live = 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        fits = np.flatnonzero((room[:live] >= need).all(axis=1))
        if len(fits):
            if rule == "dot":
                score = -((room[fits] / limits) @ (weight * need / limits))
            else:
                score = (weight * ((room[fits] - need) / limits) ** 2).sum(axis=1)
            at = fits[np.argmin(score)]
        else:
            at, live = live, live + 1
            room[at], names[at] = limits, opened
            opened += 1
        sequence[i], offset[i] = names[at], limits[0] - room[at, 0]
        room[at] -= need
        total += 1
        if total % 256 == 0:  # sequences too full for even the smallest piece leave the search
            keep = np.flatnonzero((room[:live] >= [smallest, 1.0, float(smallest) ** 2]).all(axis=1))
            room[:len(keep)], names[:len(keep)], live = room[keep], names[keep], len(keep)
    return sequence, offset


def best_fit_layout(capacity: Capacity, rule: str) -> Layout:
    """Only documents longer than a sequence are cut; the last piece is the rest."""
    longest = min(capacity.tokens, int((capacity.attention or capacity.tokens ** 2) ** 0.5))

    def layout(lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        pieces = -(-lengths // longest)
        doc = np.repeat(np.arange(len(lengths)), pieces)
        start = longest * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(longest, lengths[doc] - start)
        return doc, start, length, *best_fit(length, capacity, rule)

    return layout


def word_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: Capacity = Capacity(),
                   end_id: int = 1, rule: str = "norm") -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them whole into as few sequences as the rule finds.

    ``tokenizer`` is a tokenizer file that every executor can read. Each row is a piece with
    its token ids, its sequence_id and its offset there. An empty table gives no rows;
    repeated rows are packed each on its own.
    """
    return pack_in_tasks(docs, tokenizer or word_tokenizer(), end_id, best_fit_layout(capacity, rule))
