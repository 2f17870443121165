"""Registry settings: the column names and constants the operators share."""

from __future__ import annotations

# Floor of the PIN range the request service issues from, and the largest value a
# PIN may take (a signed 32-bit counter).
DEFAULT_FLOOR = 1_999_000_000
PIN_CEILING = 2_147_483_647

# Status codes that make a parcel active.
ACTIVE_STATUSES = (1, 3)

# The fourteen parcel types a request may name.
PARCEL_TYPES = (
    "city", "church", "common area", "easement", "federal", "highway", "park",
    "private", "rail", "roadway", "school", "sidewalk", "state", "stricken street",
)

# Every character Python's str.strip() removes: ASCII controls \t \n \v \f \r,
# the separators U+001C to U+001F, space, U+0085, no-break space and the Unicode
# spaces U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Street-suffix spellings folded to their abbreviation when comparing addresses.
STREET_SUFFIXES = {
    "STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "LANE": "LN", "PLACE": "PL",
    "DRIVE": "DR", "COURT": "CT", "TERRACE": "TER", "BOULEVARD": "BLVD",
}

# Name of the root version; its view is the base table.
ROOT_VERSION = "DEFAULT"
