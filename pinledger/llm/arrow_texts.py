"""Shared steps for operators that read texts in Arrow batches: bounded slices, words and shingles as hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20  # texts handled at once in numpy; bounds memory per Python worker, not the work

#: ASCII white space, the only characters that separate words.
SPACES = b" \t\n\r\x0b\x0c"

_mix = np.random.default_rng(20_011)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_VALUE = _mix.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BYTE_VALUE[_IS_SPACE] = 0
_RADIX = 0x9E3779B97F4A7C15
_PLACE = _mix.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _as_batch(columns: dict[str, object], fields: pa.Schema) -> pa.RecordBatch:
    arrays = [columns[f.name] for f in fields]
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a, f.type)
                                       for a, f in zip(arrays, fields)], schema=fields)


def bounded_slices(sizes: np.ndarray | list[int]) -> Iterator[tuple[int, int]]:
    """Ranges that cover all texts in order, each of bounded size; a longer text comes alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield start, stop
        start = stop


def map_texts(docs: DataFrame, key: str, text: str, schema: str,
              work: Callable[[list[int], list[str]], dict[str, object]]) -> DataFrame:
    """Apply ``work(keys, texts)`` to every row's whole text; NULL texts are read as empty.

    ``work`` returns one sequence per column of ``schema``; it sees a bounded number
    of bytes at once (a longer text comes alone) and may return any number of rows.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))
    narrow = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in bounded_slices(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)):
                part = batch.slice(start, stop - start)
                yield _as_batch(work(part.column(0).to_pylist(), part.column(1).to_pylist()), fields)

    return narrow.mapInArrow(run, schema)


def map_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table], dict[str, object]],
               schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each combination of ``keys``; cheaper than a call from Spark for each group."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group: list[pa.Table] = []  # the last group seen, which the next batch may continue
        for batch in batches:
            table = pa.table(batch)
            if not len(table):
                continue
            columns = [table[k].to_numpy() for k in keys]
            cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            begins = [0, *cuts.tolist()]
            if open_group and any(open_group[-1][k][-1] != table[k][0] for k in keys):
                yield _as_batch(work(pa.concat_tables(open_group).combine_chunks()), fields)
                open_group = []
            for begin, end in zip(begins[:-1], begins[1:]):
                yield _as_batch(work(pa.concat_tables([*open_group, table.slice(begin, end - begin)]).combine_chunks()), fields)
                open_group = []
            open_group.append(table.slice(begins[-1]))
        if open_group:
            yield _as_batch(work(pa.concat_tables(open_group).combine_chunks()), fields)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (A-Z lower-cased) and the index of each word's text."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(parts), np.uint8)
    word = ~_IS_SPACE[data]
    first = np.flatnonzero(word & ~np.concatenate(([False], word[:-1])))
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(first[0], len(data))
    place -= np.repeat(first, np.diff(np.append(first, len(data))))
    powers = np.full(int(place.max()) + 1, _RADIX, np.uint64)
    powers[0] = 1
    hashes = np.add.reduceat(_BYTE_VALUE[data[first[0]:]] * np.cumprod(powers)[place], first - first[0])
    begins = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
    return scrambled(hashes), np.searchsorted(begins, first, "right") - 1


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` consecutive words.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    words, owner = hashed_words(texts)
    counts = np.bincount(owner, minlength=len(texts)) if len(owner) else np.zeros(len(texts), int)
    begins = np.concatenate(([0], np.cumsum(counts)))
    rows = max(0, len(words) - width + 1)
    total = np.zeros(rows, np.uint64)
    for k in range(width):
        total += words[k:k + rows] * _PLACE[k]
    total = scrambled(total)
    out = []
    for n, at in zip(counts.tolist(), begins.tolist()):
        if n >= width:
            out.append(np.unique(total[at:at + n - width + 1]))
        elif n:
            short = (words[at:at + n] * _PLACE[:n]).sum(dtype=np.uint64, keepdims=True) + _PLACE[width + n]
            out.append(scrambled(short))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
