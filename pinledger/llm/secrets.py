"""Find secrets in texts with a trigram index in front of the regular expressions.

Each rule's pattern is turned into a Boolean query over the trigrams that every
match must contain. The texts of a batch are indexed by the trigrams that any rule
asks for; the query's postings are intersected and united, and only the texts that
remain are searched. Rules whose pattern guarantees no trigram search every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from re import _parser as pattern_parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinledger.llm.arrow_texts import bounded_slices, map_texts

MOST_STRINGS = 64  # alternatives a pattern part may expand to before it stops counting as literal text
EVERYTHING = ("all",)  # the query that any text fulfils


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of ``group`` for a match to count."""
    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    search: re.Pattern = field(init=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "search", re.compile(self.pattern, re.ASCII))

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.search.finditer(text) if m.end(self.group) - m.start(self.group) >= self.least]


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, 2),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

_KEY_NAME = r"[A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
_BETWEEN = r"""[\x20\t\r"'>,\\]*+"""  # what quoting or escaping puts around a key's lines
#: A private key: its BEGIN line, header fields, lines of base64 characters (long runs, and shorter ones that
#: fill the rest of a line), and the END line right after them. Other text between BEGIN and END is no key.
PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_NAME}"
    r"(?:\s*+(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\n]*+)*+"
    rf"(?:(?:{_BETWEEN}\n)*+(?:{_BETWEEN}\n?+{_BETWEEN}"
    rf"(?:[A-Za-z0-9+/=]{{20,}}+|[A-Za-z0-9+/=]++(?=\\n|{_BETWEEN}(?:\n|\Z)|-----END)))++)?+"
    rf"""(?:(?:\\[nr]|[\s"'>,\\])*+-----END {_KEY_NAME})?+""")
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _all_of(queries: list[tuple]) -> tuple:
    parts = [q for q in queries if q != EVERYTHING]
    return ("and", *parts) if parts else EVERYTHING


def _any_of(queries: list[tuple]) -> tuple:
    return EVERYTHING if EVERYTHING in queries else ("or", *queries)


def _query_of(strings: set[str]) -> tuple:
    """What a text must contain if it contains one of ``strings``, case aside."""
    grams = lambda s: [("has", s[k:k + 3].encode()) for k in range(len(s) - 2)]
    return _any_of([_all_of(grams(s.lower()) if s.isascii() else []) for s in sorted(strings)])


def _literal(op: str, arg: object) -> set[str] | None:
    """The few strings that one pattern element can match, or None if they are many."""
    if op == "LITERAL":
        return {chr(arg)}
    if op == "IN" and all(str(kind) in ("LITERAL", "RANGE") for kind, _ in arg):
        ranges = [(v, v) if str(kind) == "LITERAL" else v for kind, v in arg]
        if sum(high - low + 1 for low, high in ranges) <= 8:
            return {chr(c) for low, high in ranges for c in range(low, high + 1)}
    if op == "AT":
        return {""}
    return None


def trigram_query(parsed) -> tuple:
    """The Boolean trigram query implied by a parsed pattern."""
    strings, needed = _walk(parsed)
    return _all_of([*needed, _query_of(strings)])


def _walk(parsed) -> tuple[set[str], list[tuple]]:
    """Strings the pattern's tail may spell, and the queries of what was passed before."""
    strings, needed = {""}, []
    for op, arg in parsed:
        op, options = str(op), None
        if op == "SUBPATTERN":
            inner, before = _walk(arg[-1])
            options = None if before else inner
            needed += before + ([_query_of(inner)] if before else [])
        elif op == "BRANCH":
            branches = [_walk(b) for b in arg[1]]
            if any(before for _, before in branches):
                needed.append(_any_of([_all_of([*before, _query_of(inner)]) for inner, before in branches]))
            else:
                options = set().union(*(inner for inner, _ in branches))
        elif op in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, body = arg
            inner, before = _walk(body)
            if least <= 1 == most and not before:
                options = inner if least else inner | {""}
            elif least:
                needed += [*before, _query_of(inner)]
        else:
            options = _literal(op, arg)
        if options is None or len(strings) * len(options) > MOST_STRINGS:
            needed.append(_query_of(strings))
            strings = options if options and len(options) <= MOST_STRINGS else {""}
        else:
            strings = {a + b for a in strings for b in options}
    return strings, [q for q in needed if q != EVERYTHING]


def _grams(query: tuple) -> set[bytes]:
    return {query[1]} if query[0] == "has" else set().union(*(_grams(q) for q in query[1:]))


class TrigramIndex:
    """Postings of the wanted trigrams over one batch of texts, ASCII letters in lower case."""

    def __init__(self, texts: list[str], wanted: np.ndarray):
        parts = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        data = np.frombuffer(b"\n".join(parts) + b"\n\n", np.uint8)
        codes = data[:-2].astype(np.uint32)
        codes <<= 8
        codes |= data[1:-1]
        codes <<= 8
        codes |= data[2:]
        found = np.flatnonzero(wanted[codes])
        ends = np.cumsum([len(p) + 1 for p in parts])
        pairs = np.unique((codes[found].astype(np.int64) << 32) | np.searchsorted(ends, found, "right"))
        self._codes, self._texts = pairs >> 32, pairs & 0xFFFFFFFF
        self._every = np.arange(len(texts))

    def matching(self, query: tuple) -> np.ndarray:
        """Positions of the texts that fulfil the query."""
        if query == EVERYTHING:
            return self._every
        if query[0] == "has":
            code = int.from_bytes(query[1], "big")
            return self._texts[np.searchsorted(self._codes, code):np.searchsorted(self._codes, code, "right")]
        found = self.matching(query[1])
        for part in query[2:]:
            join = np.intersect1d if query[0] == "and" else np.union1d
            found = join(found, self.matching(part)) if len(found) or query[0] == "or" else found
        return found


def span_finder(rules: tuple[Rule, ...]) -> Callable[[list[str]], list[list[tuple[int, int, int]]]]:
    """A function that gives each text's (start, rule number, end), sorted."""
    queries = [trigram_query(pattern_parser.parse(r.pattern, re.ASCII)) for r in rules]
    grams = sorted(set().union(*(_grams(q) for q in queries if q != EVERYTHING)))

    def find(texts: list[str]) -> list[list[tuple[int, int, int]]]:
        wanted = np.zeros(1 << 24, bool)
        wanted[[int.from_bytes(g, "big") for g in grams]] = True
        index = TrigramIndex(texts, wanted)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (rule, query) in enumerate(zip(rules, queries)):
            for at in index.matching(query).tolist():
                found[at] += [(start, number, end) for start, end in rule.spans(texts[at])]
        return [sorted(spans) for spans in found]

    return find


def find_secrets(docs: DataFrame, more_rules: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text): counts and places, as code points with exclusive ends.

    ``base_sha256`` is the digest of the base rules' spans, ``spans`` lists all rules'
    spans, both as ``kind:start:end`` by start and then rule order. NULL and empty
    texts have none.
    """
    rules = (*BASE_RULES, *more_rules)
    find = span_finder(rules)

    def work(keys: list[int], texts: list[str]) -> dict[str, object]:
        found = find(texts)
        written = lambda spans: ",".join(f"{rules[n].kind}:{start}:{end}" for start, n, end in spans)
        base = [[s for s in spans if s[1] < len(BASE_RULES)] for spans in found]
        counts = {f"n_{r.kind}": [sum(s[1] == n for s in spans) for spans in base] for n, r in enumerate(BASE_RULES)}
        return {"doc_id": keys, **counts,
                "base_sha256": [hashlib.sha256(written(s).encode()).hexdigest() for s in base],
                "spans": [written(s) for s in found]}

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, "doc_id", "text", schema, work)


def mask_secrets(docs: DataFrame, mask: str = "[secret]", more_rules: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """``docs`` with every found secret replaced by ``mask``; all rows, NULL texts and other columns stay.

    Overlapping finds are replaced together.
    """
    find = span_finder((*BASE_RULES, *more_rules))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        filled = texts.fillna("").tolist()
        out = []
        for begin, end in bounded_slices([len(t) for t in filled]):
            part = filled[begin:end]
            for text, spans in zip(part, find(part)):
                pieces, at = [], 0
                for start, _, end in spans:
                    if start >= at:
                        pieces += [text[at:start], mask]
                    at = max(at, end)
                out.append("".join(pieces) + text[at:] if spans else text)
        return pd.Series(out, texts.index, dtype=object).mask(texts.isna(), None)

    return docs.withColumn("text", masked("text"))
