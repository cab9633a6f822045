"""Find and redact e-mail addresses, phone numbers and IPv4 addresses in text.

One combined Java regular expression tries EMAIL, then PHONE, then IPV4 at
each position, left to right, and matches never overlap. ``split`` on that
expression gives the text between matches and ``regexp_extract_all`` the
matches, in the same order, so redaction and counting run as JVM expressions
with no per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detector patterns (Java regex syntax, no capturing groups inside). Repeated groups are
# possessive: backtracking into them would take stack space for every label of a long address.
# A search starts where a run of address characters does, or right after the match before.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_LABEL = r"[A-Za-z0-9-]++\."
EMAIL = rf"{_LOCAL}@(?:(?:{_LABEL}(?![A-Za-z]{{2}}))*+{_LABEL}(?=[A-Za-z]{{2}}))++[A-Za-z]++"
PHONE = r"(?<![0-9])(?:\+[0-9]{1,3}-)?[0-9]{3}-[0-9]{3}-[0-9]{4}(?![0-9])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4 = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9.])"

DETECTORS = {"EMAIL": EMAIL, "PHONE": PHONE, "IPV4": IPV4}
INFO_TYPES = tuple(DETECTORS)


def pattern(kinds: Sequence[str] = INFO_TYPES) -> str:
    """One expression with a group per detector, tried in the order of ``INFO_TYPES`` at each position."""
    if unknown := set(kinds) - set(INFO_TYPES):
        raise ValueError(f"unknown detectors: {sorted(unknown)}")
    return "|".join(f"({DETECTORS[k]})" for k in INFO_TYPES if k in kinds)


def match_kinds(text: Column, kinds: Sequence[str] = INFO_TYPES) -> Column:
    """Array of info types, one per match, in text order (null text gives null)."""
    chosen = [k for k in INFO_TYPES if k in kinds]
    # Matches are found once, then told apart: only an address has an @, and only a phone number a hyphen.
    found = F.regexp_extract_all(text, F.lit(pattern(chosen)), F.lit(0))
    return F.transform(found, lambda m: F.when(m.contains("@"), "EMAIL").when(m.contains("-"), "PHONE").otherwise("IPV4"))


def redact(text: Column, kinds: Sequence[str] = INFO_TYPES) -> Column:
    """``text`` with each match replaced by ``[EMAIL]``, ``[PHONE]`` or ``[IPV4]``."""
    pieces = F.split(text, pattern(kinds), -1)
    labels = F.transform(match_kinds(text, kinds), lambda k: F.concat(F.lit("["), k, F.lit("]")))
    tail = F.zip_with(labels, F.slice(pieces, 2, F.size(pieces)), lambda lab, piece: F.concat(lab, piece))
    return F.concat(F.element_at(pieces, 1), F.array_join(tail, ""))


def has_match(text: Column, kinds: Sequence[str] = INFO_TYPES) -> Column:
    return text.rlike(pattern(kinds))
