"""Regex-based detection of PII with a recognizable format."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Listed in tie-break order for spans. The last two are detected only by the model.
PII_KINDS = ("email", "ip", "card", "phone", "name", "secret")

# Context words that typically precede an entity, in English, German, French and Spanish.
CUE_WORDS = {
    "card": "card visa mastercard karte carte tarjeta".split(),
    "phone": "phone tel mobile fax call telefon téléphone teléfono".split(),
    "name": "mr mrs ms dr prof dear name author herr frau monsieur madame señor señora".split(),
    "secret": "password passwd pwd secret token api_key bearer passwort contraseña".split(),
}


class Span(NamedTuple):
    """An entity span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


def _is_card_number(match: re.Match) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


# Maps each kind to (prefilter regex, full regex, match validator).
# The email pattern also consumes runs with no domain, and the IP pattern never starts inside a
# number. Neither affects the results, but both keep matching linear on very long runs.
_DETECTORS: dict[str, tuple[str, str, Callable[[re.Match], bool]]] = {
    "email": (
        r"@[A-Za-z0-9-]+\.",
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?",
        lambda match: bool(match[1]),
    ),
    "ip": (
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
    ),
    "card": (r"([0-9][ -]?){14}", r"[0-9](?:[ -]?[0-9]++)+", _is_card_number),
    "phone": (
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pattern_spans(texts: pa.Array) -> dict[int, list[Span]]:
    """Return the leftmost non-overlapping valid matches of each kind, keyed by text index."""
    spans_by_row: dict[int, list[Span]] = {}
    for kind, (prefilter, pattern, is_valid) in _DETECTORS.items():
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, prefilter).fill_null(False)
        ).tolist():
            for match in filter(is_valid, re.finditer(pattern, texts[row].as_py())):
                spans_by_row.setdefault(row, []).append(Span(kind, *match.span()))
    return spans_by_row
