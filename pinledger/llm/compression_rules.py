"""Keep or reject documents by word statistics and by how well their text compresses.

Each text is compressed with zstandard as a whole and in fixed chunks. Natural
prose falls in a band of ratios (original size over compressed size) that depends
on its length; repetitive text lies above the band, random or encoded text below.
Long texts compress better the longer they are, so their band holds for equal sections,
and the ratio of the whole text has an upper limit that grows with its length.
"""

from __future__ import annotations

from collections import Counter
from math import log2

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinledger.llm.arrow_texts import SPACES, map_texts

SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 4096
SECTION_BYTES = 32_768  # longer texts are cut into equal sections of at most this size

#: (texts up to this many bytes, least ratio, greatest ratio) for whole texts. The limits lie just outside
#: what clean prose in alphabetic languages reaches at each length; the last ones also hold for all sections together.
WHOLE_BANDS = ((512, 1.2, 2.02), (1_024, 1.3, 2.05), (2_048, 1.5, 2.16), (4_096, 1.65, 2.28), (8_192, 1.8, 2.36),
               (float("inf"), 1.9, 2.46))
#: Greatest ratio of a whole text beyond one section: it may rise by ``WHOLE_RISE`` with each doubling of the length.
WHOLE_RISE = 0.1
#: Ratios of a single full chunk, and the share of a text's chunks that may leave them.
CHUNK_BAND, CHUNK_SHARE = (1.75, 2.35), 0.5

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, whole_ratio double, bad_chunks long")


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words covered by windows of ``width`` words that occur at least twice, the first one included."""
    windows = list(zip(*(words[k:] for k in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, until = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + width - max(until, at)
            until = at + width
    return covered


def compression_verdict(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, int, bool]:
    """Whole-text ratio, number of full chunks outside their band, and whether the text is kept."""
    whole = judged = len(data) / len(compressor.compress(data))
    repetitive = False
    if len(data) > SECTION_BYTES:
        repetitive = whole > WHOLE_BANDS[-1][2] + WHOLE_RISE * log2(len(data) / SECTION_BYTES)
        size = -(-len(data) // -(-len(data) // SECTION_BYTES))
        judged = len(data) / sum(len(compressor.compress(data[at:at + size])) for at in range(0, len(data), size))
    low, high = next((low, high) for most, low, high in WHOLE_BANDS if len(data) <= most)
    full = range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)
    ratios = [CHUNK_BYTES / len(compressor.compress(data[at:at + CHUNK_BYTES])) for at in full]
    bad = sum(not CHUNK_BAND[0] <= r <= CHUNK_BAND[1] for r in ratios)
    return whole, bad, low <= judged <= high and not repetitive and bad <= CHUNK_SHARE * len(ratios)


def judged(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """Everything in ``SCHEMA`` after doc_id, for one text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    ratio, bad, banded = compression_verdict(data, compressor)
    return (len(words), len(text) - sum(data.count(c) for c in SPACES), sum(data.count(c) for c in SYMBOLS),
            len(lines) - len(set(lines)), repeats, failed, banded and not failed, ratio, bad)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text); other columns are ignored.

    NULL and empty texts have no words and fail. Words are separated by ASCII white
    space; lines by line feeds. Repeated rows are judged each on its own.
    """
    names = [f.split()[0] for f in SCHEMA.split(", ")]

    def work(keys: list[int], texts: list[str]) -> dict[str, object]:
        compressor = zstandard.ZstdCompressor(level=1)
        return dict(zip(names, [keys, *zip(*(judged(text, compressor) for text in texts))]))

    return map_texts(docs, "doc_id", "text", SCHEMA, work)


def keep_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, with all their columns; no text is shuffled."""
    verdict = SCHEMA.split(", ").index("kept boolean") - 1

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        compressor = zstandard.ZstdCompressor(level=1)
        return texts.fillna("").map(lambda text: judged(text, compressor)[verdict]).astype(bool)

    return docs.where(kept("text"))
