"""Encode texts with a SentencePiece merge vocabulary, leaving out merges at random but repeatably.

Merges are taken from an agenda, best first, and each is skipped when a hash
keyed by the word's document and position says so. So every occurrence of a word can be
segmented in its own way, and all ways decode to it exactly. At a dropout of 0 the
segmentation is the vocabulary's own.

The agendas of many words are worked off together, one merge of each word at a time.
Pieces are numbered by their place in the merge order, so that the number of a merged
piece is also its rank in the agenda.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pinledger.llm.arrow_texts import map_texts, scrambled

WIDTHS = (2, 4, 6, 8, 10, 13, 18, 26, 40)  # words up to so many characters share a table; longer ones have a heap each
ROWS = 50_000  # words in one table; bounds memory, not the work
NEVER = np.int32(2 ** 31 - 1)  # the rank of a pair that can't merge
SLOTS = 22  # bits of the hash table's index

SPACE = "▁"  # how the vocabulary writes a space


class Pieces:
    """A merge vocabulary with its agenda, for one dropout and seed."""

    def __init__(self, path: str, dropout: float, seed: int):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        plain.sort(key=lambda i: (-model.get_score(i), i))
        pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in plain]
        self._ids = np.array(plain, np.int32)
        self._bytes = np.zeros(256, np.int32)
        self._texts = [b""] * len(ids)
        for i, piece in zip(plain, pieces):
            self._texts[i] = piece.encode()
        for i in filter(model.is_byte, ids):
            value = int(model.id_to_piece(i)[1:-1], 16)
            self._bytes[value], self._texts[i] = i, bytes([value])
        self._skipped, self._seed = np.uint64(dropout * 2 ** 53), seed

        # Characters that are no pieces have numbers after all pieces.
        self._of_character = np.arange(len(plain), len(plain) + 0x110000, dtype=np.int32)
        numbers = {piece: n for n, piece in enumerate(pieces)}
        for piece, n in numbers.items():
            if len(piece) == 1:
                self._of_character[ord(piece)] = n
        self._base = len(plain) + 0x110000 + 1
        self._merges: dict[int, int] = {}  # number of the merged piece by both parts
        for piece, n in numbers.items():
            for at in range(1, len(piece)):
                parts = [numbers.get(x, int(self._of_character[ord(x)]) if len(x) == 1 else None)
                         for x in (piece[:at], piece[at:])]
                if None not in parts:
                    self._merges[parts[0] * self._base + parts[1]] = n
        self._index_merges()

    def _index_merges(self) -> None:
        """The merges as a hash table of numpy arrays; pairs whose slot is taken go to a sorted list."""
        pairs = np.array(sorted(self._merges), np.int64)
        merged = np.array([self._merges[p] for p in pairs.tolist()], np.int32)
        self._pair_at, self._merged_at = np.full(1 << SLOTS, -1, np.int64), np.full(1 << SLOTS, NEVER)
        slots = self._slots(pairs)
        self._pair_at[slots] = pairs
        late = self._pair_at[slots] != pairs
        self._merged_at[slots[~late]] = merged[~late]
        self._shared = np.zeros(1 << SLOTS, bool)
        self._shared[slots[late]] = True
        self._late_pairs, self._late_merged = np.append(pairs[late], np.iinfo(np.int64).max), np.append(merged[late], NEVER)

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)).view(np.int64)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of the piece that each pair makes, or NEVER."""
        pairs = left * np.int64(self._base) + right
        slots = self._slots(pairs)
        found = np.where(self._pair_at[slots] == pairs, self._merged_at[slots], NEVER)
        rest = np.flatnonzero(self._shared[slots] & (found == NEVER))
        at = np.searchsorted(self._late_pairs, pairs[rest])
        found[rest] = np.where(self._late_pairs[at] == pairs[rest], self._late_merged[at], NEVER)
        return found

    def _is_skipped(self, places: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Whether the candidate merges that come up at these turns are left out at these places."""
        return scrambled(places ^ scrambled(turns.astype(np.uint64) + np.uint64(1))) >> np.uint64(11) < self._skipped

    def _skips(self, place: int) -> Iterator[bool]:
        for start in count(0, 1024):
            yield from self._is_skipped(np.uint64(place), np.arange(start, start + 1024)).tolist()

    def merge_words(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Work off the agendas of all rows; parts that were merged into the one before become -1.

        ``values`` has one word's characters in each row, with -1 after their end and in the last
        column, which also stands for the neighbour before the first part.
        """
        width = values.shape[1]
        columns = np.arange(width, dtype=np.int32)
        after = np.tile(np.minimum(columns + 1, width - 1), (len(values), 1)).ravel()
        before = np.tile(np.where(columns, columns - 1, width - 1), (len(values), 1)).ravel()
        agenda = np.full(values.shape, NEVER)
        agenda[:, :-1] = self._merged(values[:, :-1].ravel(), values[:, 1:].ravel()).reshape(len(values), -1)
        parts, ranks, rows = values.ravel(), agenda.ravel(), np.arange(len(values))
        for turn in count():
            best = agenda[rows].argmin(axis=1)
            merged = ranks[rows * width + best]
            open_ = merged != NEVER
            rows, best, merged = rows[open_], best[open_], merged[open_]
            if not len(rows):
                return parts.reshape(values.shape)
            skipped = self._is_skipped(places[rows], np.array([turn]))
            ranks[rows[skipped] * width + best[skipped]] = NEVER
            start, merged = rows[~skipped] * width, merged[~skipped]
            left = start + best[~skipped]
            right = start + after[left]
            following, last = start + after[right], start + before[left]
            parts[left], parts[right], ranks[right] = merged, -1, NEVER
            after[left], before[following] = after[right], left - start
            ranks[left] = self._merged(merged, parts[following])
            ranks[last] = self._merged(parts[last], merged)

    def merge_long(self, parts: list[int], place: int) -> list[int]:
        """The same merges in the same order from a heap, for text without spaces."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        skips, merge_of, base = self._skips(place), self._merges.get, self._base
        agenda = [(merged, i, i + 1) for i in range(len(parts) - 1)
                  if (merged := merge_of(parts[i] * base + parts[i + 1])) is not None]
        heapq.heapify(agenda)
        while agenda:
            merged, left, right = heapq.heappop(agenda)
            if parts[left] < 0 or after[left] != right or merge_of(parts[left] * base + parts[right]) != merged:
                continue  # one of the two has been merged with another since
            if next(skips):
                continue
            parts[left], parts[right] = merged, -1
            follower = after[left] = after[right]
            if follower < len(parts):
                before[follower] = left
                if (pair := merge_of(merged * base + parts[follower])) is not None:
                    heapq.heappush(agenda, (pair, left, follower))
            if (last := before[left]) >= 0 and (pair := merge_of(parts[last] * base + merged)) is not None:
                heapq.heappush(agenda, (pair, last, left))
        return parts

    def _merge_all(self, parts: np.ndarray, starts: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> None:
        """Merge the parts of all words in place."""
        for narrower, width in zip((1, *WIDTHS), WIDTHS):
            words = np.flatnonzero((lengths > narrower) & (lengths <= width))
            for at in range(0, len(words), ROWS):
                some = words[at:at + ROWS]
                inside = np.arange(width + 1) < lengths[some, None]
                where = (starts[some, None] + np.arange(width + 1))[inside]
                values = np.full(inside.shape, -1, np.int32)
                values[inside] = parts[where]
                parts[where] = self.merge_words(values, places[some])[inside]
        for word in np.flatnonzero(lengths > WIDTHS[-1]).tolist():
            inside = slice(starts[word], starts[word] + lengths[word])
            parts[inside] = self.merge_long(parts[inside].tolist(), int(places[word]))

    def encode_all(self, texts: list[str], keys: list[object]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and their number in each text.

        A text's key and each word's position decide which of its merges are skipped.
        """
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        characters = np.frombuffer("".join(f" {t}" for t in texts if t).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(characters):
            return np.zeros(0, np.int32), sizes
        ends = np.cumsum(sizes)
        first = characters == ord(" ")  # no piece joins a word with the space after it
        first[1:] &= ~first[:-1]
        first[(ends - sizes)[sizes > 0]] = True
        starts = np.flatnonzero(first)
        words = np.diff(np.searchsorted(starts, np.append(0, ends)))
        seeds = np.array([int.from_bytes(blake2b(f"{self._seed} {k}".encode(), digest_size=8).digest(), "little")
                          for k in keys], np.uint64)
        position = np.arange(len(starts)) - np.repeat(np.cumsum(words) - words, words)
        places = scrambled(position.astype(np.uint64) + np.repeat(seeds, words))
        parts = self._of_character[characters]
        self._merge_all(parts, starts, np.diff(np.append(starts, len(parts))), places)

        kept = np.flatnonzero(parts >= 0)
        parts = parts[kept]
        unknown = parts >= len(self._ids)
        letters = characters[kept[unknown]]
        counts = np.ones(len(parts), np.int64)
        counts[unknown] += (letters >= 0x80).astype(np.int64) + (letters >= 0x800) + (letters >= 0x10000)
        spelled = np.repeat(unknown, counts)
        ids = np.empty(len(spelled), np.int32)
        ids[~spelled] = self._ids[parts[~unknown]]
        ids[spelled] = self._bytes[np.frombuffer(
            letters.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)]
        until = np.append(0, np.cumsum(counts))[np.searchsorted(kept, ends)]
        return ids, np.diff(until, prepend=0)

    def encode(self, text: str, key: object = 0) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text], [key])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell, without the space that encoding puts first."""
        return b"".join(map(self._texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_loaded: dict[tuple, Pieces] = {}


def pieces_of(path: str, dropout: float, seed: int) -> Pieces:
    """The vocabulary, read once per Python worker."""
    if (path, dropout, seed) not in _loaded:
        _loaded[path, dropout, seed] = Pieces(path, dropout, seed)
    return _loaded[path, dropout, seed]


def _worker(path: str, dropout: float, seed: int) -> Callable[[list[int], list[str]], dict[str, object]]:
    def work(keys: list[int], texts: list[str]) -> dict[str, object]:
        pieces = pieces_of(path, dropout, seed)
        ids, counts = pieces.encode_all(texts, keys)
        ends = np.cumsum([0, *counts]).astype(np.int32)
        same = [pieces.decode(ids[a:b]) == t for a, b, t in zip(ends[:-1], ends[1:], texts)]
        return {"doc_id": keys, "ids": pa.ListArray.from_arrays(ends, ids), "n_ids": counts, "lossless": same}
    return work


def encode_documents(docs: DataFrame, model: str | None = None, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """(doc_id, ids, n_ids, lossless) for every row of ``docs`` (doc_id, text).

    ``model`` is a SentencePiece merge model that every executor can read; by default
    the one in the folder that TOKENIZER_DIR names. ``lossless`` says whether decoding
    gave the text back. NULL and empty texts have no ids. Equal rows have equal ids.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return map_texts(docs, "doc_id", "text", "doc_id long, ids array<int>, n_ids long, lossless boolean",
                     _worker(path, dropout, seed))
