"""Score document quality with a small convolutional network over bytes, in numpy.

Bytes are looked up in a learned table; learned filters slide over them, across the
borders of blocks too, and each filter's greatest response is kept per block. Overlapping chunks of two neighbouring
blocks cover the whole text; the mean and the maximum over a text's chunks give its
probability. Training uses a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinledger.llm.arrow_texts import map_texts

BLOCK = 512  # bytes; a chunk is two blocks and overlaps the next by one
WIDTH, STRIDE = 12, 4  # bytes under a filter, and between its positions
DEPTH, FILTERS = 4, 16  # values per byte, and number of filters
POSITIONS = BLOCK // STRIDE
AHEAD = WIDTH - STRIDE  # bytes of the next block that a block's last filter position covers
AT_ONCE = 512  # blocks convolved together


def byte_blocks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as zero-padded blocks, at least one each, and the first block of each text.

    After its own bytes, each block has the first ``AHEAD`` bytes of the text's next block.
    """
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    counts = np.array([max(1, -(-len(p) // BLOCK)) for p in parts])
    data = b"".join(p.ljust(n * BLOCK, b"\0") for p, n in zip(parts, counts.tolist()))
    own, firsts = np.frombuffer(data, np.uint8).reshape(-1, BLOCK), np.cumsum(counts) - counts
    ahead = np.roll(own[:, :AHEAD], -1, axis=0)
    ahead[firsts - 1] = 0  # a text's last block stands before the next text's first
    return np.hstack([own, ahead]), firsts


class ByteNetwork:
    """The network's weights; ``score`` gives one probability per text."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.training = False
        self.weights = {
            "table": draw(size=(256, DEPTH)).astype(np.float32),
            "filters": (draw(size=(WIDTH * DEPTH, FILTERS)) / np.sqrt(WIDTH * DEPTH)).astype(np.float32),
            "shift": np.zeros(FILTERS, np.float32),
            "out": np.zeros(2 * FILTERS, np.float32),
            "base": np.zeros(1, np.float32)}

    def pooled(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's greatest response in every block, and its position."""
        w, best, where = self.weights, [], []
        for at in range(0, len(blocks), AT_ONCE):
            seen = w["table"][blocks[at:at + AT_ONCE]]
            step = seen.strides
            windows = np.lib.stride_tricks.as_strided(
                seen, (len(seen), POSITIONS, WIDTH * DEPTH), (step[0], STRIDE * step[1], step[2]))
            response = windows.reshape(-1, WIDTH * DEPTH) @ w["filters"]
            response = response.reshape(len(seen), POSITIONS, FILTERS)
            best.append(response.max(axis=1))
            if self.training:
                where.append(response.argmax(axis=1))
        return np.concatenate(best), np.concatenate(where) if where else np.zeros(0, int)

    def combined(self, blocks: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Features of each text: the mean and the maximum of its chunks."""
        best, where = self.pooled(blocks)
        active = np.tanh(best + self.weights["shift"])
        last = np.append(firsts[1:], len(blocks)) - 1
        after = np.minimum(np.arange(len(blocks)) + 1, np.repeat(last, last - firsts + 1))
        second = active[after] > active
        chunks = np.where(second, active[after], active)
        # The last block has no successor, so its chunk counts only where it is the only one.
        counts = np.maximum(last - firsts, 1)
        use = np.ones(len(blocks), np.float32)
        use[last[last > firsts]] = 0
        mean = np.add.reduceat(chunks * use[:, None], firsts) / counts[:, None]
        return np.hstack([mean, np.maximum.reduceat(chunks, firsts)]), (active, where, second, after, use, counts, chunks)

    def score(self, texts: list[str]) -> np.ndarray:
        features, _ = self.combined(*byte_blocks(texts))
        return 1 / (1 + np.exp(-(features @ self.weights["out"] + self.weights["base"]).astype(float)))

    def gradients(self, blocks: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss by each weight."""
        w = self.weights
        features, (active, where, second, after, use, counts, chunks) = self.combined(blocks, firsts)
        error = (1 / (1 + np.exp(-(features @ w["out"] + w["base"]))) - labels) / len(labels)
        owner = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(blocks))))
        top = (chunks == features[owner, FILTERS:]).astype(np.float32)
        top /= np.add.reduceat(top, firsts)[owner]  # chunks that are equally high share the slope
        by_chunk = error[owner, None] * (w["out"][:FILTERS] * (use / counts[owner])[:, None] + w["out"][FILTERS:] * top)
        by_block = np.where(second, 0, by_chunk)
        np.add.at(by_block, after, np.where(second, by_chunk, 0))
        by_block = by_block * (1 - active ** 2)
        places = where[:, :, None] * STRIDE + np.arange(WIDTH)
        under = blocks[np.arange(len(blocks))[:, None, None], places]
        seen = w["table"][under]
        filters = np.einsum("bfwd,bf->wdf", seen, by_block).reshape(WIDTH * DEPTH, FILTERS)
        by_byte = by_block[:, :, None, None] * w["filters"].T.reshape(FILTERS, WIDTH, DEPTH)
        table = np.stack([np.bincount(under.ravel(), by_byte[..., d].ravel(), 256) for d in range(DEPTH)], axis=1)
        return {"table": table, "filters": filters, "shift": by_block.sum(axis=0), "out": error @ features,
                "base": error.sum(keepdims=True)}

    def fit(self, texts: list[str], labels: np.ndarray, passes: int = 14, batch: int = 64, rate: float = 0.01) -> None:
        """Adam over shuffled batches, with a falling rate."""
        order = np.random.default_rng(1)
        slow = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps, done = passes * -(-len(texts) // batch), 0
        self.training = True
        for _ in range(passes):
            shuffled = order.permutation(len(texts))
            for at in range(0, len(texts), batch):
                rows = shuffled[at:at + batch]
                slopes = self.gradients(*byte_blocks([texts[i] for i in rows]), labels[rows])
                done += 1
                for k, slope in slopes.items():
                    slow[k] += 0.1 * (slope - slow[k])
                    square[k] += 0.01 * (slope ** 2 - square[k])
                    step = slow[k] / (1 - 0.9 ** done) / (np.sqrt(square[k] / (1 - 0.99 ** done)) + 1e-7)
                    self.weights[k] -= (rate * (1 - done / (steps + 1)) * step).astype(np.float32)
        self.training = False


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which training never sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, rows: int, most: int) -> DataFrame:
    """(doc_id, text, quality) of up to ``rows`` labelled documents outside the held-out fifth.

    Of a text longer than ``most`` characters, an excerpt of that length at a place
    drawn from its hash is taken; only this sample is bounded, never what is scored.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))) \
        .select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - most, F.lit(0)) + 1).cast("int") + 1
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", F.substr("text", begin, F.lit(most)).alias("text"), "quality")


def train(docs: DataFrame, labels: DataFrame, rows: int = 5_000, most: int = 8_000) -> ByteNetwork:
    """Fit the network; at most ``rows`` excerpts of ``most`` characters reach Spark's driver."""
    sample = sorted(training_texts(docs, labels, rows, most).collect())
    network = ByteNetwork()
    if sample:
        network.fit([r.text for r in sample], np.array([r.quality for r in sample], np.float32))
    return network


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text); the text alone is scored.

    NULL and empty texts are scored as one block without bytes. Without usable labels
    every score is one half.
    """
    network = train(docs, labels)

    def work(keys: list[int], texts: list[str]) -> dict[str, object]:
        return {"doc_id": keys, "score": network.score(texts)}

    return map_texts(docs, "doc_id", "text", "doc_id long, score double", work) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                (F.col("score") >= threshold).cast("int").alias("predicted"))
