"""Column expressions for the registry's text rules, all evaluated inside the JVM."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinledger.config import PARCEL_TYPES, STREET_SUFFIXES, WHITESPACE

# A Java regex character class holding exactly the characters of WHITESPACE.
WS_CLASS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE) + "]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_parcel_type(c) -> Column:
    """Lower case, with leading and trailing Unicode white space removed; NULL stays NULL."""
    return F.btrim(F.lower(_col(c)), F.lit(WHITESPACE))


def is_known_type(c) -> Column:
    """True when the normalized type is one of the fourteen listed ones; false for NULL."""
    return F.coalesce(normalize_parcel_type(c).isin(*PARCEL_TYPES), F.lit(False))


def version_from_username(c) -> Column:
    """The named version of a user: every '.' replaced by '_', case kept."""
    return F.translate(_col(c), ".", "_")


def blank_null(c) -> Column:
    """Show NULL text as ''; every other value, white space included, stays."""
    return F.coalesce(_col(c), F.lit(""))


def has_edge_or_double_space(c) -> Column:
    return _col(c).rlike(f"^{WS_CLASS}|{WS_CLASS}\\z|{WS_CLASS}{{2}}")


def has_lower_case(c) -> Column:
    return _col(c).rlike("\\p{Ll}")


def has_non_ascii(c) -> Column:
    return _col(c).rlike("[^\\x00-\\x7F]")


# Map registry codes: three ASCII digits, one ASCII capital, six ASCII digits.
MAPREG_PATTERN = "^[0-9]{3}[A-Z][0-9]{6}\\z"


def is_well_formed_mapreg(c) -> Column:
    return _col(c).rlike(MAPREG_PATTERN)


@F.pandas_udf(T.StringType())
def _nfkc_upper(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFKC").str.upper()


def fold_address(c) -> Column:
    """Address spelling used to suggest near matches.

    Unicode NFKC and upper case (a vectorized pandas helper, as Spark has no NFKC
    function), then white space trimmed and collapsed and a trailing street suffix
    abbreviated, in the JVM.
    """
    s = F.btrim(_nfkc_upper(_col(c)), F.lit(WHITESPACE))
    s = F.regexp_replace(s, f"{WS_CLASS}+", " ")
    suffixes = F.create_map(*[F.lit(x) for kv in STREET_SUFFIXES.items() for x in kv])
    last = F.substring_index(s, " ", -1)
    head = F.substr(s, F.lit(1), F.length(s) - F.length(last))
    return F.concat(head, F.coalesce(F.element_at(suffixes, last), last))


def may_fold(c) -> Column:
    """False for addresses that ``fold_address`` surely leaves as they are; needs no Python."""
    suffixes = "|".join(STREET_SUFFIXES)
    return _col(c).rlike(f"[^\\x20-\\x7E]|[a-z]|^ | \\z|  |(?:^| )(?:{suffixes})\\z")


def standard_mapreg(c) -> Column:
    """The map registry code in NFKC and upper case without white space, if that makes it well formed."""
    code = F.regexp_replace(_nfkc_upper(_col(c)), WS_CLASS, "")
    return F.when(is_well_formed_mapreg(code), code).otherwise(_col(c))


def python_fold_address(value: str | None) -> str | None:
    """The same folding in plain Python, for checking the Spark expression."""
    if value is None:
        return None
    s = unicodedata.normalize("NFKC", value).upper().strip(WHITESPACE)
    s = re.sub("[" + re.escape(WHITESPACE) + "]+", " ", s)
    head, sep, last = s.rpartition(" ")
    return head + sep + STREET_SUFFIXES.get(last, last)
