"""Pack tokenized documents with almost no padding, from a histogram of their lengths.

Shortest-pack-first: lengths are placed longest first, each into the open packs that
hold least so far. Packs with the same content are one pattern with a count, so the work
depends on the histogram and not on the number of documents. Documents then take the
places of their length by rank. Last, the emptiest packs are taken apart to fill the
room that is left in all others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from pinledger.llm.packing import pack_in_tasks, word_tokenizer


def pack_histogram(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts[n]`` items of each length n: rows of (length, packs, first pack, offset).

    A row stands for one place in each of ``packs`` consecutive packs. Rows of one length
    follow one another in the order in which its items take them.
    """
    patterns: list[list[tuple[int, tuple]]] = [[] for _ in range(capacity + 1)]  # (packs, content) by room left
    widest = 0
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            while widest and not patterns[widest]:
                widest -= 1
            if widest >= length:  # one item into each pack of the emptiest pattern
                room, times = widest, 1
                packs, content = patterns[room].pop()
                if packs > left:
                    patterns[room].append((packs - left, content))
                packs = min(packs, left)
            else:  # new packs, full of this length
                room, times, content = capacity, min(left, capacity // length), ()
                packs = left // times
            left -= packs * times
            room -= times * length
            patterns[room].append((packs, (length, times, content)))
            widest = max(widest, room)
    rows, first = [], 0
    for packs, content in (pattern for group in patterns for pattern in group):
        offset = 0
        while content:
            length, times, content = content
            rows += [(length, packs, first, offset + k * length) for k in range(times)]
            offset += times * length
        first += packs
    return np.array(rows, np.int64).reshape(-1, 4)


def fill_rooms(length: np.ndarray, pack: np.ndarray, offset: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Cut the items of the emptiest packs so that every other pack is full.

    Returns item, start, length, pack and offset of every part. What remains after filling
    goes into packs whose sizes are powers of two, which need no padding.
    """
    used = np.bincount(pack, length).astype(np.int64)
    order = np.argsort(used, kind="stable")
    given, room = np.cumsum(used[order]), capacity - used[order]
    needed = room.sum() - np.cumsum(room)  # by the packs after each one
    donors = int(np.argmax(given >= needed)) + 1
    gives = np.zeros(len(used), bool)
    gives[order[:donors]] = True
    stays = ~gives[pack]
    items = np.flatnonzero(~stays)
    items = items[np.lexsort((offset[items], pack[items]))]
    rest = int(given[donors - 1] - needed[donors - 1])
    powers = 1 << np.flatnonzero([rest >> k & 1 for k in range(capacity.bit_length())])[::-1]
    takers = order[donors:][room[donors:] > 0]
    sizes = np.concatenate([capacity - used[takers], powers]).astype(np.int64)
    targets = np.concatenate([takers, len(used) + np.arange(len(powers))])
    at = np.concatenate([used[takers], np.zeros(len(powers), np.int64)])
    item_ends, size_ends = np.cumsum(length[items]), np.cumsum(sizes)
    cuts = np.union1d(item_ends, size_ends)
    begins = np.concatenate(([0], cuts[:-1])).astype(np.int64)
    which, where = np.searchsorted(item_ends, begins, "right"), np.searchsorted(size_ends, begins, "right")
    return (np.concatenate([np.flatnonzero(stays), items[which]]),
            np.concatenate([np.zeros(stays.sum(), np.int64), begins - (item_ends - length[items])[which]]),
            np.concatenate([length[stays], cuts - begins]),
            np.concatenate([pack[stays], targets[where]]),
            np.concatenate([offset[stays], at[where] + begins - (size_ends - sizes)[where]]))


def pattern_layout(lengths: np.ndarray, capacity: int = 4096) -> tuple[np.ndarray, ...]:
    """Pieces of documents of these lengths: document, start, length, sequence and offset there.

    Full sequences are cut off long documents first; the rests are packed by patterns.
    """
    whole = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = capacity * (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole))
    full = [doc, start, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), np.int64)]
    rest = lengths % capacity
    if not rest.any():
        return tuple(full)
    counts = np.bincount(rest, minlength=capacity)
    counts[0] = 0
    places = pack_histogram(counts, capacity)
    places = places[np.argsort(places[:, 0], kind="stable")]
    packs = places[:, 1]
    nth = np.arange(packs.sum()) - np.repeat(np.cumsum(packs) - packs, packs)
    ranked = np.argsort(rest, kind="stable")[(rest == 0).sum():]  # by length, then rank; places are in the same order
    item, begin, size, pack, offset = fill_rooms(rest[ranked], np.repeat(places[:, 2], packs) + nth,
                                                 np.repeat(places[:, 3], packs), capacity)
    owner = ranked[item]
    cut = [owner, whole[owner] * capacity + begin, size, len(doc) + pack, offset]
    return tuple(np.concatenate(pair) for pair in zip(full, cut))


def pack_by_patterns(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into sequences of ``capacity`` tokens without padding.

    Each row is a piece with its token ids, its document's length, its sequence_id and its
    offset there. Only the last sequences of a block are shorter, and those are powers of
    two. NULL and empty texts are one end token; repeated rows are packed each on its own;
    an empty table gives no rows.
    """
    return pack_in_tasks(docs, tokenizer or word_tokenizer(), end_id, lambda lengths: pattern_layout(lengths, capacity))
